"""Text files of updates, read whole and in many small pieces. The lines are made up for the tests."""

from __future__ import annotations

import random

import pytest

from keyledger.plans.feeds import run_load_update_files
from keyledger.sources.logs import read_log
from keyledger.sources.text import read_numbered_lines


def plain_lines(data: bytes) -> list[str]:
    text = data.decode().removeprefix("﻿").replace("\r\n", "\n").replace("\r", "\n")
    return text.removesuffix("\n").split("\n") if text else []


@pytest.fixture(scope="module")
def files(tmp_path_factory):
    draw = random.Random(2)
    folder = tmp_path_factory.mktemp("updates")
    parts = ["7:Ann", "7:Bo:b", "é:", ":x", "no separator", "", "8: Eve ", "9:" + "long " * 50]
    content = {"b.txt": "".join(draw.choice(parts) + draw.choice(["\n", "\r\n", "\r"]) for _ in range(900)),
               "a/z 1+2%41.txt": "﻿7:first\n﻿7:second", "a/ü.txt": "".join(f"{i % 5}:{i}\n" for i in range(400)), "empty.txt": ""}
    for name, text in content.items():
        path = folder / name
        path.parent.mkdir(exist_ok=True)
        path.write_bytes(text.encode())
    return str(folder), {name: text.encode() for name, text in content.items()}


@pytest.mark.parametrize("piece", ["128m", "1000b", "173b"])
def test_lines_are_numbered_however_files_are_divided(spark, files, piece):
    folder, content = files
    before = {c: spark.conf.get(c) for c in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", piece)
    spark.conf.set("spark.sql.files.openCostInBytes", "1b")
    try:
        got = [tuple(r) for r in read_numbered_lines(spark, folder).orderBy("place").collect()]
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    rows = [(name, i + 1, line) for name in sorted(content) for i, line in enumerate(plain_lines(content[name]))]
    assert got == [(name, i, place + 1, line) for place, (name, i, line) in enumerate(rows)]


def test_loading_again_appends_nothing(spark, files, tmp_path):
    folder, content = files
    for _ in range(2):
        rows = run_load_update_files(spark, folder, f"{tmp_path}/names", f"{tmp_path}/rejects", "2026-03-02 00:00:00")
    lines = [line for name in sorted(content) for line in plain_lines(content[name])]
    ranks: dict[str, int] = {}
    want = []
    for line in lines:
        key, found, value = line.partition(":")
        if found:
            ranks[key] = ranks.get(key, 0) + 1
            want.append((key, value, ranks[key]))
    assert sorted((r.key, r.value, r.seq) for r in rows.where("accepted").collect()) == sorted(want)
    assert sorted((r.key, r.value, r.seq) for r in read_log(spark, f"{tmp_path}/names").collect()) == sorted(want)
    rejects = spark.read.parquet(f"{tmp_path}/rejects")
    assert rejects.columns == ["file_name", "line_no", "line"] and rejects.count() == len(lines) - len(want)
