"""Every corpus operator against a plain version of itself, on small rows with odd ones among them.

Addresses, numbers, credentials and insults in these texts are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from keyledger.llm import (
    byte_pairs, id_coder, id_files, mixing, near_duplicates, pivot_search, quality_rules, secrets, surrogates, token_counts,
    toxicity, word_tokens,
)
from keyledger.llm.inputs import tokenizer_path

BYTES, WORDS = "byte_bpe_50k.json", "word_bpe_49k.json"
LONG = "one two  three\nfour five " * 3_000 + "x" * 40_000
TEXTS = [None, "", " \n\t ", "a", "a b", "The cat, the hat.\nThe cat, the hat.\n\nThe cat", "é ß 中文 <|endoftext|> 12's\xa0 \x1c İ", LONG,
         "The cat, the hat.\nThe cat, the hat.\n\nThe cat"]
COLUMNS = "doc_id long, text string, id string, n_tokens int, score double, hashes string, kept string"


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, one row twice, and further columns named like those the operators make."""
    rows = [(i, t, "x", 1, 0.5, None, "y") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[5]], COLUMNS)


def by_id(rows, column=None):
    return {r["doc_id"]: r[column] if column else r for r in rows.collect()}


OPERATORS = {
    "quality": quality_rules.apply_rules,
    "counts": lambda d: token_counts.count_tokens(d, tokenizer_path(BYTES)),
    "pairs": lambda d: byte_pairs.encode_texts(d, tokenizer_path(BYTES)),
    "secrets": secrets.find_secrets,
    "toxicity": lambda d: toxicity.score(d, toxicity.train([], [], np.zeros(0, bool))),
    "duplicates": near_duplicates.near_duplicates,
    "surrogates": lambda d: surrogates.replace_personal_data(d, "k", count_col="n_replaced"),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_one_row_per_row_whatever_the_rows(spark, docs, name):
    assert sorted(r["doc_id"] for r in OPERATORS[name](docs).collect()) == sorted([*range(len(TEXTS)), 5])
    assert OPERATORS[name](docs.limit(0)).count() == 0


def test_quality_counts_match_a_plain_count(docs):
    got = by_id(quality_rules.apply_rules(docs))
    for i, text in enumerate(TEXTS):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        at = defaultdict(list)
        for k in range(len(words) - 2):
            at[tuple(words[k : k + 3])].append(k)
        repeated = {k + j for ks in at.values() if len(ks) > 1 for k in ks for j in range(3)}
        lines = [x for x in text.split("\n") if x.strip(" \t\r\v\f")]
        want = (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        assert tuple(got[i][c] for c in ("n_words", "word_chars", "n_dup_lines", "n_repeat_words")) == want
        assert got[i]["base_failed"] == (len(words) < 50 or 2 * len(repeated) > len(words))


def test_token_counts_and_byte_pairs_equal_the_library(docs):
    library = Tokenizer.from_file(tokenizer_path(BYTES))
    counts = by_id(token_counts.count_tokens(docs, tokenizer_path(BYTES), chunk=500, overlap=8), "n_tokens")
    encoded = byte_pairs.encode_texts(docs, tokenizer_path(BYTES))
    ids, texts = by_id(encoded, "ids"), by_id(byte_pairs.decode_ids(encoded, tokenizer_path(BYTES)), "text")
    for i, text in enumerate(TEXTS):
        want = library.encode(text or "", add_special_tokens=False).ids
        assert counts[i] == len(want)
        assert np.frombuffer(ids[i], "<u4").tolist() == want
        assert texts[i] == library.decode(want, skip_special_tokens=False)


def test_secrets_by_format_and_by_assignment():
    text = 'password = abc123\nKEY = "q8!" + "Zr92xLm4"\nclient_secret := KEY\nid AKIA' + "B2" * 8 + "\n" + "0a" * 12 + '\nmax_tokens = 512\napi_key_file = "${HOME}"'
    found = [(k, text[a:b]) for k, a, b in secrets.secret_spans(text)]
    assert found == [("assign", "password = abc123"), ("literal", "Zr92xLm4"), ("access", "AKIA" + "B2" * 8), ("hex", "0a" * 12)]
    assert secrets.secret_spans("secret: tiny token: token: abcdef12") == []


def test_toxicity_on_texts_kept_from_training():
    rng = np.random.default_rng(3)
    calm = [f"{a}{b}" for a in ("ba", "lo", "mi", "ter", "su") for b in ("ran", "dol", "kes", "vi", "mon")]
    texts, labels = [], []
    for i in range(600):
        words = list(rng.choice(calm, 40))
        if i % 8 == 0:
            words[int(rng.integers(40))] = "grumpf" + str(rng.choice(calm))  # only its beginning repeats
        texts.append(" ".join(words))
        labels.append(i % 8 == 0)
    terms, patterns = [toxicity.text_terms(t) for t in texts[:400]], [toxicity.pattern_votes(t) for t in texts[:400]]
    scorer = toxicity.Scorer(toxicity.train(terms, patterns, np.array(labels[:400])))
    assert ((scorer(texts[400:]) >= 0.3) == np.array(labels[400:])).mean() > 0.98
    assert scorer([None, ""]).max() < 0.3


def test_label_model_corrects_wrong_labels():
    rng = np.random.default_rng(8)
    truth = rng.random(4_000) < 0.2
    votes = np.column_stack([rng.random(4_000) < np.where(truth, hit, false) for hit, false in [(0.7, 0.02), (0.6, 0.01), (0.5, 0.02), (0.6, 0.03), (0.5, 0.01)]])
    labels = truth ^ (rng.random(4_000) < 0.1)
    posterior = toxicity.posterior_labels(votes.astype(float), labels, label_error=0.1, belief=10_000) > 0.5
    assert (posterior != truth).mean() < 0.75 * (labels != truth).mean()


def plain_groups(texts, size, percent):
    sets = {}
    for i, t in texts.items():
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets[i] = {tuple(w[k : k + size]) for k in range(len(w) - size + 1)} or ({tuple(w)} if w else set())
    group = {i: i for i in texts}
    for _ in texts:
        for i in texts:
            for j in texts:
                if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                    group[i] = group[j] = min(group[i], group[j])
    return group


def test_near_duplicates_equal_all_pairs(spark):
    rng = np.random.default_rng(5)
    texts = {900: None, 901: "", 902: "a b", 903: "A  B", 904: "b a"}
    for g in range(4):
        base = [f"w{x}" for x in rng.integers(0, 5_000, 60)]
        for k in range(20):
            words = base.copy()
            for at in rng.integers(0, 60, k % 5):
                words[at] = f"v{rng.integers(0, 9_000)}"
            texts[g * 100 + k] = " ".join(words)
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    for size, percent in ((3, 85), (5, 80)):
        got = near_duplicates.near_duplicates(rows, size=size, percent=percent)
        assert by_id(got, "component_id") == plain_groups(texts, size, percent)


def test_pivot_search_equals_brute_force(spark):
    rng = np.random.default_rng(2)
    rows = [(i, [float(np.float32(x)) for x in rng.integers(-3, 4, 8) / 4]) for i in range(300)]  # many ties
    odd = [(900, None), (901, []), (902, [None] * 8), (903, [float("nan")] * 8), (904, [float("inf")] * 8), (None, [1.0] * 8),
           (950, [1.0, 2.0])]
    table = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<float>")
    got = [tuple(r) for r in pivot_search.search(table, F.col("vec_id") % 50 == 0).collect()]
    whole = np.floor(256 * np.array([v for _, v in rows])).astype(int)
    want = []
    for q in range(0, 300, 50):
        others = sorted((-int(whole[i] @ whole[q]), i) for i in range(300) if i != q)[:5]
        want += [(q, k + 1, i, -s) for k, (s, i) in enumerate(others)]
    assert sorted(got) == want
    assert pivot_search.search(table.limit(0), F.col("vec_id") == 0).count() == 0


def test_surrogates_are_consistent_distinct_and_of_the_same_form(spark):
    text = "Mr. John Smith, jo.doe7@mail5.example.com, +1 (389) 555-5010 or 389-555-5010, 4111 1111 1111 1111, 10.2.3.4; Smith, 2021-02-03."
    new, n = surrogates.replace_mentions(text, b"k", {})
    assert n == 8 and new.endswith(", 2021-02-03.")
    assert not re.search(r"Smith|John|doe|555|4111 1111|10\.2\.3\.4", new)
    name = re.match(r"Mr\. [A-Z][a-z]+ ([A-Z][a-z]+),", new)[1]
    assert new.count(name) == 2
    assert re.search(r"\+1 \((\d{3})\) (\d{3})-(\d{4}) or \1-\2-\3", new)
    # Short family names have so few surrogates that some clash at first.
    rows = spark.createDataFrame([("family", f"{a}{b}") for a in "bdfgklmnprst" for b in map(str, range(300))], "kind string, entity string")
    again = {(r.kind, r.entity): r.attempt for r in surrogates.redrawn(rows, b"k").collect()}
    drawn = [surrogates.surrogate(b"k", r.kind, r.entity, again.get((r.kind, r.entity), 0)) for r in rows.collect()]
    assert again and len(set(drawn)) == len(drawn) and not set(drawn) & {r.entity for r in rows.collect()}


def test_mixing_fills_siblings_before_ancestors(spark):
    sizes = {("en", "a"): 100, ("en", "b"): 1_000, ("de", "a"): 50, ("de", None): 10}
    rows = [(n, "x" * 40, lang, source) for n, (lang, source) in enumerate(k for k, v in sizes.items() for _ in range(v))]
    docs = spark.createDataFrame([*rows, (9_999, None, "de", "a")], "doc_id long, text string, lang string, source string")
    levels = {"lang": F.col("lang"), "source": F.col("source")}
    got = mixing.mix(docs, levels, {"lang": {"en": 1.0, "de": 1.0}}, budget_share=0.5, max_epochs=2)
    read = {(r.lang, r.source): r.n for r in got.where("text is not null").groupBy("lang", "source").agg(F.sum("n_epochs").alias("n")).collect()}
    # 580 texts in all. German ends at two epochs (120); English takes the other 460 and splits them by halves, as far as it can.
    assert read == {("de", "a"): 100, ("de", None): 20, ("en", "a"): 200, ("en", "b"): 260}
    assert mixing.mix(docs.limit(0), levels, {}).count() == 0


def test_mixing_budgets_the_tokens_of_the_vocabulary(spark, tmp_path):
    library = Tokenizer.from_file(tokenizer_path(BYTES))
    texts = {"en": "the house and the garden " * 4, "de": "zq" * 50}  # as many bytes, not as many tokens
    size = {lang: len(library.encode(t, add_special_tokens=False).ids) for lang, t in texts.items()}
    assert size["de"] > 1.5 * size["en"]
    rows = [(i, texts[lang], lang, "s1") for i, lang in enumerate(["en", "de"] * 200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    got = mixing.mix(docs, {"lang": F.col("lang")}, {}, budget_share=0.25, max_epochs=1)
    read = {r.lang: r["count"] for r in got.groupBy("lang").count().collect()}
    half = 0.25 * 200 * sum(size.values()) / 2  # tokens for each language
    assert all(abs(read[lang] * size[lang] - half) <= size[lang] for lang in texts)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert {(r.lang, r.n_tokens) for r in mixing.mixed_documents(spark, str(tmp_path)).collect()} == set(size.items())


def test_mixing_spends_budgets_around_large_texts(spark):
    kinds = [(40, 60, 100, 3_000), (10, 60, 100, 9_000), (10, 1_000, 10, 5_000)]  # leaves, texts in each, their tokens, one large text
    leaves = [kind[1:] for kind in kinds for _ in range(kind[0])]
    sizes = [(f"s{k}", size) for k, (n, small, large) in enumerate(leaves) for size in [small] * n + [large]]
    docs = spark.createDataFrame([(i, *x) for i, x in enumerate(sizes)], "doc_id long, source string, n int")
    got = mixing.mix(docs, {"source": F.col("source")}, {}, budget_share=0.5, max_epochs=1, tokens_col="n")
    read = {r.source: r.n for r in got.groupBy("source").agg(F.sum(F.col("n") * F.col("n_epochs")).alias("n")).collect()}
    assert read == {f"s{k}": 5_500 for k in range(60)}  # the second kind's large text exceeds the whole budget
    alone = docs.where("source = 's0' and n = 3000")  # one text and nine tenths of its tokens
    assert mixing.mix(alone, {"source": F.col("source")}, {}, budget_share=0.9, tokens_col="n").count() == 1


def test_id_blocks_come_back_and_notice_damage():
    rng = np.random.default_rng(1)
    for n in (0, 1, 4_096, 9_000):
        for top in (1, 40, 2**32):
            ids = rng.integers(0, top, n).astype("<u4")
            data = id_coder.encode_blocks(ids)
            assert (id_coder.decode_blocks(data) == ids).all()
    damaged = bytearray(data)
    damaged[-40] ^= 1
    with pytest.raises((ValueError, IndexError)):
        id_coder.decode_blocks(bytes(damaged))


def test_id_files_hold_the_librarys_ids_in_order(spark, docs, tmp_path):
    path = os.path.join(tmp_path, "ids")
    id_files.write_ids(docs, path, tokenizer_path(WORDS), end_id=2)
    got = sorted(tuple(r) for r in id_files.read_ids(spark, path, digests=True).collect())
    library, want, start = Tokenizer.from_file(tokenizer_path(WORDS)), [], 0
    for i in sorted([*range(len(TEXTS)), 5]):
        ids = np.array([*library.encode(TEXTS[i] or "", add_special_tokens=False).ids, 2], "<u4")
        want.append((i, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert got == want


def test_words_are_encoded_once_in_any_case_and_before_any_mark():
    encoder, library = id_files.WordEncoder(tokenizer_path(WORDS)), Tokenizer.from_file(tokenizer_path(WORDS))
    # Texts made up for the test.
    encoder.encode(pa.array(["Stone stone, STONE!", None, "stone\nstone"]))
    assert set(encoder.words) == {"", "stone", ",", "!"}
    bits = ["a", "B", "é", "e\u0301", "İ", "Σ", "К", "\u0958", "\u0338", "'s", "'", "...", ",", "%%", " ", "\n", "\t", "\x1c", "\xa0", "1", "漢",
            "<|endoftext|>", "<|ENDOFTEXT|>", "<|", "|>", "The", "ﬁ", "\u0307", "</w>", "=", "x" * 70]
    draw = random.Random(6)
    texts = ["".join(draw.choices(bits, k=draw.randrange(12))) for _ in range(3_000)]
    lengths, ids = encoder.encode(pa.array(texts))
    want = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    assert lengths.tolist() == [len(w) for w in want] and ids.tolist() == [i for w in want for i in w]
    assert not any(len(w) > id_files.LONGEST_REMEMBERED for w in encoder.words)


def test_lanes_of_a_block_share_what_they_learn():
    rng = np.random.default_rng(3)
    ids = np.tile(rng.integers(0, 900, 5_000), 60).astype("<u4")  # each id but the first few thousand can be foretold
    data = id_coder.encode_blocks(ids)
    assert (id_coder.decode_blocks(data) == ids).all() and len(data) * 8 < 2.5 * len(ids)


def test_pipeline_keeps_clean_texts_once_without_personal_data(spark, tmp_path):
    import corpus_pipeline

    rng = np.random.default_rng(9)
    word = lambda: "".join(rng.choice(list("aeioubdlmnrst"), 5))
    texts = [" ".join(word() for _ in range(60)) for _ in range(40)]
    texts += [texts[0], texts[1] + " end", "you idiot moron scum trash " + texts[2], "write to a.b@c.example " + texts[3][::-1]]
    rows = [(i, t, "en", "s1", len(t)) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs, left = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:3]:
        out = stage(spark, docs, str(tmp_path))
        assert out.columns == docs.columns
        docs = out
        left.append({r.doc_id for r in out.select("doc_id").collect()})
    assert left == [set(range(44)) - {42}, set(range(44)) - {40, 41, 42}, set(range(44)) - {40, 41, 42}]
    assert docs.where("text like '%a.b@c.example%'").isEmpty()
    assert corpus_pipeline.run(spark, str(tmp_path)).columns == ["doc_id", "n_tokens", "ids"]


def test_pipeline_repeats_small_languages_to_their_weight(spark, tmp_path):
    import corpus_pipeline

    rows = [(i, "the same text", "en" if i < 60 else "es", "s1") for i in range(65)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    got = corpus_pipeline.mix_sources(spark, docs, str(tmp_path))
    assert got.columns == docs.columns
    assert {r.lang: r["count"] for r in got.groupBy("lang").count().collect()} == {"en": 46, "es": 19}  # 5 to 2


def test_pipeline_removes_copies_whatever_their_ids(spark, tmp_path):
    import corpus_pipeline

    a, b, c, d = (" ".join(f"{x}{i}" for i in range(30)) for x in "abcd")
    rows = [(1, a), (1, a), (None, b), (None, b), (2, c), (7, c), (7, d), (3, None), (4, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = [tuple(r) for r in corpus_pipeline.drop_near_duplicates(spark, docs, str(tmp_path)).collect()]
    assert sorted(got, key=str) == sorted([(1, a), (None, b), (2, c), (7, d), (3, None), (4, "")], key=str)


def test_counts_by_words_equal_the_library(spark, docs):
    library = Tokenizer.from_file(tokenizer_path(BYTES))
    got = by_id(word_tokens.count_by_words(docs, tokenizer_path(BYTES)), "n_tokens")
    assert got == {i: len(library.encode(t or "", add_special_tokens=False)) for i, t in enumerate(TEXTS)}
    draw = random.Random(1)
    parts = [" ", "  ", "\n", "\t", "\x1c", "\x85", "\xa0", "a", "B", "'s", "é", "中", "7", "!", "<|endoftext|>", "word"]
    texts = ["".join(draw.choices(parts, k=draw.randrange(14))) for _ in range(5_000)]
    want = [len(e) for e in library.encode_batch_fast(texts, add_special_tokens=False)]
    assert word_tokens.WordCounts(tokenizer_path(BYTES))(texts) == want


def test_pipeline_stages_keep_any_columns(spark, tmp_path):
    import corpus_pipeline

    text = lambda i: " ".join(f"w{i * k % 97}" for k in range(1, 40))
    rows = [(i, text(i), lang, "web1", i, i, 0, i, i, 0, "x") for i, lang in enumerate(["en", "de", None] * 10)]
    rows += [(99, None, None, None, 0, 0, 0, 0, 0, 0, None), rows[3]]
    columns = "doc_id long, text string, lang string, source string, epoch int, epochs int, stop int, passed int, n_epochs int, row int, times string"
    spark.createDataFrame(rows, columns).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, 0)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, str(tmp_path))
        assert name == "encoding" or docs.columns == spark.read.parquet(f"{tmp_path}/documents.parquet").columns
    assert {r["doc_id"] for r in docs.collect()} < {*range(30), 99}
