"""Each corpus operator against a plain Python restatement, on small rows made up here."""

import hashlib
import re
import zlib
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from wxrisk.llm import contamination, language, packing, privacy, quality, repeats, sharding, similar, token_files, urls
from wxrisk.llm.tokens import default_ranks, encoding, ids

WORD = "[^\x20\x09-\x0d]+"
RANDOM = np.random.default_rng(5)
PROSE = " ".join(f"word{n}" for n in RANDOM.integers(0, 500, 300))


def near(text, every):
    return " ".join(w if i % every else f"new{i}" for i, w in enumerate(text.split(" ")))


# Made-up personal data: reserved domains, test card numbers, fictional phone numbers.
PRIVATE = "Dear Anna Smith, a.b@c.example.com or 10.0.0.255, 300.1.2.3.4; pay 4111 1111 1111 1111 or call +1 (743) 555-3824é"
TEXTS = [
    PROSE, PROSE, near(PROSE, 60), near(PROSE, 50), near(PROSE, 9), PROSE.upper(), "two words", "two words", None, "", " \n\t", "x" * 5000,
    "\n".join(["same line here"] * 12), PRIVATE, "Müller 𝄞 " + PRIVATE, "1 " * 3000, PROSE[:900] + " and " + PROSE[:900],
]


@pytest.fixture(scope="module")
def documents(spark):
    """Odd rows, and columns whose names the operators use themselves."""
    rows = [(i, t, ["en", "de", None][i % 3], None if i == 3 else f"s{i % 2}", -1, "x") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, shard int, key string").repartition(3)


@pytest.fixture(scope="module")
def nothing(documents):
    return documents.where("doc_id < 0")


def test_near_duplicates(documents, nothing):
    sets = []
    for text in TEXTS:
        words = re.findall(WORD, (text or "").lower())
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(sets)))
    for i in range(len(sets)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similar.near_duplicates(documents).collect()}
    assert got == {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}
    assert similar.near_duplicates(nothing).count() == 0


def test_longer_variant_of_a_text_with_copies(spark):
    """The copies make the text's own shingles frequent, so the variant's rarest are those it has alone."""
    for words in (500, 1000, 3000):
        text = " ".join(f"w{n}" for n in range(words))
        longer = text + "".join(f" more{n}" for n in range(words * 18 // 100))
        rows = [(i, text) for i in range(12)] + [(12, longer), (13, longer.replace("w", "v"))]
        got = similar.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).collect()
        assert {r["doc_id"]: r["component_id"] for r in got} == dict.fromkeys(range(13), 0) | {13: 13}


def test_one_row_of_each_group_of_near_duplicates_stays(spark):
    other = PROSE.replace("word", "other")
    rows = [(5, PROSE), (5, PROSE), (None, PROSE), (7, near(PROSE, 60)), (7, other), (None, "no id"), (None, "no id"), (8, None), (None, " "), (None, " ")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = [tuple(r) for r in corpus_pipeline.without_near_duplicates(spark, docs, "").collect()]
    assert Counter(got) == Counter([(5, PROSE), (7, other), (None, "no id"), (8, None), (None, " "), (None, " ")])


def test_url_rules(spark):
    rules = urls.site_rules(spark, [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/")])
    cases = {
        "http://A.Example.NET/en/x?q": ("a.example.net", "/en/x", "example.net/en/", "allow"),
        "http://example.net/de/": ("example.net", "/de/", "net/", "block"), "http://net": ("net", "", None, "allow"),
        "https://www.example.com/de/1#a": ("www.example.com", "/de/1", "example.com/de/", "block"),
        "http://notexample.com/de/": ("notexample.com", "/de/", None, "allow"), "http://a.org/login": ("a.org", "/login", None, "block"),
        "http://casino.example.org/": ("casino.example.org", "/", None, "block"), "no url": ("", "", None, "allow"), None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame(list(enumerate(cases)), "page_id long, url string")
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in urls.judged(pages, "page_id", rules, urls.general_rules(spark)).collect()}
    assert got == dict(enumerate(cases.values()))


def test_personal_data(documents, nothing):
    got = {r["doc_id"]: r for r in privacy.personal_data(documents).collect()}
    spans = {s.split(":")[0]: PRIVATE[int(s.split(":")[1]) : int(s.split(":")[2])] for s in got[13]["spans"].split(",")}
    strict = {"email": "a.b@c.example.com", "ip": "10.0.0.255", "card": "4111 1111 1111 1111", "phone": "+1 (743) 555-3824"}
    assert {k: v for k, v in spans.items() if k in strict} == strict
    base = ",".join(f"{k}:{PRIVATE.index(v)}:{PRIVATE.index(v) + len(v)}" for k, v in strict.items())
    assert got[13]["base_sha256"] == hashlib.sha256(base.encode()).hexdigest()
    shifted = ",".join(f"{k}:{PRIVATE.index(v) + 9}:{PRIVATE.index(v) + len(v) + 9}" for k, v in strict.items())
    assert got[14]["base_sha256"] == hashlib.sha256(shifted.encode()).hexdigest()
    assert got[8]["spans"] == "" and len(got) == len(TEXTS) and privacy.personal_data(nothing).count() == 0
    masked = {r["doc_id"]: r["text"] for r in privacy.masked(documents).collect()}
    assert "@" not in masked[13] and "300.1.2.3.4" in masked[13] and masked[0] == PROSE and masked[8] is None


def test_language(spark, nothing):
    words = {"en": "the of and with that this house", "fr": "le la être avec où maison déjà"}
    rows = [(i, " ".join(RANDOM.choice(words[lang].split(), 30)), lang) for i in range(120) for lang in [("en", "fr")[i % 2]]]
    rows += [(200, None, "en"), (201, "123 !?", "fr"), (202, "the house", None)]
    got = {r["doc_id"]: r for r in language.identified(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert all(got[i]["lang_pred"] == lang for i, _, lang in rows[:120]) and got[200]["lang_pred"] == got[201]["lang_pred"] == "und"
    assert all(got[i]["held_out"] == (zlib.crc32(str(i).encode()) % 3 == 1) for i, _, _ in rows)
    assert language.identified(nothing).count() == 0


def test_benchmark_leaks(spark, documents, nothing):
    item = " ".join(f"Question{i}" for i in range(12))
    edited = item.replace("3", "x").replace("Question7", "question")
    rows = [(0, f"before {item} after"), (1, edited), (2, item[:60]), (3, None), (4, PROSE)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(9, item), (8, None), (7, "short")], "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]): r["distance"] for r in contamination.leaks(docs, benchmark).collect()}
    assert got == {(0, 9): 0, (1, 9): 2}
    assert {r["doc_id"] for r in contamination.without_leaks(docs, benchmark).collect()} == {2, 3, 4}
    assert contamination.leaks(nothing, benchmark).count() == 0 == contamination.leaks(docs, benchmark.where("item_id = 0")).count()


@pytest.mark.parametrize("targets", [None, {"s0": 3.0, "s1": 1.0}])
def test_packing_loses_nothing(documents, nothing, targets):
    coder = encoding(default_ranks())
    pieces = packing.packed(documents, default_ranks(), targets, length=64, slot=16).toPandas()
    for doc_id, own in pieces.sort_values("start").groupby("doc_id"):
        expected, at = np.append(ids(coder, TEXTS[doc_id]), 1).astype("<u4"), 0
        for piece in own.itertuples():
            assert piece.start == at and piece.ids_crc32 == zlib.crc32(expected[at : at + piece.length].tobytes())
            at += piece.length
        assert at == len(expected) == own["doc_tokens"].iloc[0]
    filled = pieces.sort_values(["sequence_id", "offset"]).groupby("sequence_id")
    assert list(filled.groups) == list(range(len(filled))) and (filled["length"].sum().iloc[:-1] == 64).all()
    assert all((own["offset"] == own["length"].cumsum() - own["length"]).all() for _, own in filled)
    assert packing.packed(nothing, default_ranks()).count() == 0


def test_quality_counts(documents, nothing):
    for r in quality.judged(documents, quality.default_model()).collect():
        text = TEXTS[r["doc_id"]] or ""
        words = re.findall(WORD, text)
        runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        often = Counter(runs)
        repeated = {i + k for i, run in enumerate(runs) if often[run] > 1 for k in range(5)}
        lines = [line for line in text.split("\n") if re.search(WORD, line)]
        assert (r["n_words"], r["word_chars"], r["n_dup_lines"], r["n_repeat_words"]) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        assert r["base_failed"] == (len(words) < 10 or 100 * len(repeated) > 20 * len(words)) and not (r["base_failed"] and r["kept"])
    assert quality.judged(nothing, quality.default_model()).count() == 0


def test_shards(documents, nothing):
    root = sharding.tree(2, 2, 2)
    placed = sharding.shards(documents, root, sharding.joined(root, 8)).toPandas()
    assert all(sorted(own["slot"]) == list(range(len(own))) for _, own in placed.groupby("shard"))
    moved = placed[placed["shard"] != placed["grown_shard"]]
    assert len(placed) == len(TEXTS) and (moved["grown_shard"] == 8).all()
    assert dict(zip(placed["doc_id"], placed["size"])) == {i: len((t or "").encode()) + 16 for i, t in enumerate(TEXTS)}
    assert sharding.shards(nothing, root, root).count() == 0


def check_cuts(documents, texts):
    data = [(t or "").encode() for t in texts]
    often = Counter(d[i : i + 400] for d in data for i in range(len(d) - 399))
    for r in documents.collect():
        own = data[r["doc_id"]]
        gone = bytearray(len(own))
        for i in range(len(own) - 399):
            if often[own[i : i + 400]] > 1:
                gone[i : i + 400] = b"\1" * 400
        kept = bytes(b for b, g in zip(own, gone) if not g)
        assert (r["n_removed"], r["kept_sha256"]) == (sum(gone), hashlib.sha256(kept).hexdigest())
        assert r["n_spans"] == len(re.findall(b"\1+", bytes(gone)))


def test_repeated_passages(documents, nothing):
    check_cuts(repeats.without_repeats(documents), TEXTS)
    assert repeats.without_repeats(nothing).count() == 0


def test_passage_in_many_different_texts(spark):
    """No Python group holds all the surroundings of a passage, which grow with the corpus."""
    passage = "".join(RANDOM.choice(list("abcdefgh"), 450))
    edges = ["".join(RANDOM.choice(list("ijklmnop"), 300)) for _ in range(400)]
    texts = [edges[2 * i] + passage + edges[2 * i + 1] for i in range(200)]
    cut = repeats.without_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert "FlatMapGroups" not in cut._jdf.queryExecution().toString()
    check_cuts(cut, texts)


def test_passages_barely_long_enough(spark):
    """Shared stretches of 380 to 520 bytes, cut from one text at random places, among unshared bytes."""
    whole = "".join(RANDOM.choice(list("abcdefgh"), 700))
    texts = []
    for size in RANDOM.integers(380, 520, 150):
        at = RANDOM.integers(0, len(whole) - size)
        left, right = ("".join(RANDOM.choice(list("ijklmnop"), n)) for n in RANDOM.integers(0, 150, 2))
        texts.append(left + whole[at : at + size] + right)
    for some in (texts[:6], texts[6:20], texts):
        check_cuts(repeats.without_repeats(spark.createDataFrame(list(enumerate(some)), "doc_id long, text string")), some)


def test_documents_across_token_files(spark, tmp_path):
    tokens = RANDOM.integers(0, 40, 400).astype("<u2")
    for i, part in enumerate(np.split(tokens, [3, 50, 51, 300])):
        (tmp_path / f"{i}.bin").write_bytes(part.tobytes())
    ends = np.flatnonzero(tokens == 0)
    got = token_files.document_tokens(spark, str(tmp_path), separator=0).orderBy("path", "ends_at").toPandas()
    assert got[got["ends_at"].notna()]["n_tokens"].tolist() == (np.diff(ends, prepend=-1) - 1).tolist()
    assert got[got["ends_at"].isna()]["n_tokens"].sum() == len(tokens) - 1 - ends[-1]


def test_token_files_longer_than_spark_reads_whole(spark, tmp_path, monkeypatch):
    """Ranges are read on their own: a limit on whole files, set low here, does not apply."""
    monkeypatch.setattr(token_files, "RANGE_BYTES", 64, raising=False)
    tokens = RANDOM.integers(0, 60, 3000).astype("<u4")
    tokens[500:700] = 7
    for i, part in enumerate(np.split(tokens, [1000, 1000, 1016])):
        (tmp_path / f"part {i}%20.bin").write_bytes(part.tobytes())
    ends = np.flatnonzero(tokens == 0)
    spark.conf.set("spark.sql.sources.binaryFile.maxLength", 100)
    try:
        got = token_files.document_tokens(spark, str(tmp_path), separator=0, width=4).orderBy("path", "ends_at").toPandas()
    finally:
        spark.conf.unset("spark.sql.sources.binaryFile.maxLength")
    assert got[got["ends_at"].notna()]["n_tokens"].tolist() == (np.diff(ends, prepend=-1) - 1).tolist()
    assert got[got["ends_at"].isna()]["n_tokens"].sum() == len(tokens) - 1 - ends[-1]
