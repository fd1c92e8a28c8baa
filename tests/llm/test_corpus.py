"""The corpus operators against brute force, exact round trips and held-out rows.

All texts are made up for the tests: NULL and empty ones, repeated rows, odd
white space, very long words and characters beyond ASCII are among them.
"""

from __future__ import annotations

import base64
import hashlib
import io
import os
import random
import re
import time
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shelfwise.llm import cleaning, fingerprint, lengths, mixing, neardup, packing, queries, repeats, toxicity, urls, warc
from shelfwise.llm.components import connected_components
from shelfwise.llm.tokens import text_encoder

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, lang string, source string, start string, epoch int"


def made_up_texts(n: int = 60) -> list[str | None]:
    draw = random.Random(7)
    words = ["stone", "river", "été", "ß", "Lamp", "of", "the", "a", "naïve", "x" * 40]
    shared = " ".join(draw.choice(words) for _ in range(60))
    texts = []
    for k in range(n):
        text = " ".join(f"{draw.choice(words)}{draw.randrange(90)}" for _ in range(draw.randrange(3, 120)))
        if k % 5 == 0:
            text = f"{text[:50]}\n{shared} {text[50:]}"
        texts.append(text)
    near = texts[7].split(" ")
    near[len(near) // 2] = "changed"
    odd = [None, "", " ", "one", "one", "ha " * 300, "a\x1cb c", "\n\n", texts[3], texts[3].upper(), " ".join(near)]
    return texts + odd


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, t, [None, "en", "fr"][k % 3], f"s{k % 4}", "extra", 9) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def test_packing_round_trip(docs, nothing, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(queries.tokenizer_file())
    pieces = packing.pack(docs, queries.tokenizer_file(), length=64).collect()
    sequences = {}
    for k, text in enumerate(texts):
        own = sorted((p for p in pieces if p.doc_id == k), key=lambda p: p.start)
        ids = b"".join(bytes(p.ids) for p in own)
        want = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert [int.from_bytes(ids[i : i + 4], "little") for i in range(0, len(ids), 4)] == want
        assert {p.doc_tokens for p in own} == {len(want)}
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 64 and end & (end - 1) == 0
    assert packing.pack(nothing, queries.tokenizer_file()).count() == 0


@pytest.mark.parametrize("text", ["One.<|endoftext|>Two.", f"a{' ' * 1_000_000}b", "\n \t" * 400_000, " " * 99_999 + "c"])
def test_tokens_are_those_of_the_tokenizer(text):
    from tokenizers import Tokenizer

    want = Tokenizer.from_file(queries.tokenizer_file()).encode(text).ids
    assert text_encoder(queries.tokenizer_file())(text).tolist() == want


def test_length_histogram(docs, nothing):
    sizes = [r.n_tokens for r in lengths.token_counts(docs, queries.tokenizer_file()).collect()]
    rows = lengths.length_histogram(docs, queries.tokenizer_file()).collect()
    assert {r.n_tokens: r.n_docs for r in rows} == Counter(sizes)
    for r in rows:
        assert r.tokens_within == sum(min(s, r.n_tokens) for s in sizes)
        assert r.docs_at_least == sum(s >= r.n_tokens for s in sizes)
        assert r.docs_at_most == sum(s <= r.n_tokens for s in sizes)
    assert lengths.length_histogram(nothing, queries.tokenizer_file(), ["lang"]).count() == 0


def without_repeats(texts: list[str | None], depth: int) -> list[tuple]:
    seen, out = set(), []
    for text in texts:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - depth + 1):
            if data[k : k + depth] in seen:
                gone[k : k + depth] = b"\1" * depth
            seen.add(data[k : k + depth])
        out.append((len(data), sum(gone), len(re.findall(b"\1+", gone)), bytes(b for b, g in zip(data, gone) if not g)))
    return out


def test_repeats_match_brute_force(docs, nothing, texts):
    rows = repeats.remove_repeats(docs).collect()
    got = {r.row.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in rows}
    assert [got[k] for k in range(len(texts))] == without_repeats(texts, 100)
    assert repeats.remove_repeats(nothing).count() == 0


def test_repeated_rows_count_one_after_the_other(docs, texts):
    removed = repeats.remove_repeats(docs.union(docs)).agg(F.sum("n_removed")).first()[0]
    both = [t for t in texts for _ in range(2)]
    assert removed == sum(r[1] for r in without_repeats(both, 100))


def test_cut_passages_leave_whole_characters(spark):
    # Made-up texts with a replacement character of their own; 艀, 艁, 艂 and 鉀 share bytes.
    passage = "".join(f"{n} " for n in range(60))
    texts = ["Odd \ufffd sign.", f"x艀{passage}艀y", f"\ufffd艁é{passage}艁\ufffd", f"z鉀{passage}艂"]
    docs = spark.createDataFrame([(k, t, len(t)) for k, t in enumerate(texts)], "doc_id long, text string, n_chars long")
    rows = corpus_pipeline.without_repeated_passages(spark, docs, "").collect()
    want = [*texts[:2], "\ufffd艁é\ufffd", "z"]
    assert {r.doc_id: (r.text, r.n_chars) for r in rows} == {k: (t, len(t)) for k, t in enumerate(want)}


def shingles(text: str | None) -> set:
    words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_match_brute_force(docs, nothing, texts):
    sets = [shingles(t) for t in texts]
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    rows = {r.doc_id: r for r in neardup.link_near_duplicates(docs).collect()}
    assert [(rows[k].n_shingles, rows[k].component_id) for k in rows] == [(len(sets[k]), group[k]) for k in rows]
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows.values())
    assert neardup.link_near_duplicates(nothing).count() == 0


@pytest.mark.parametrize("outsiders_first", [False, True])
def test_near_duplicates_of_a_large_group_near_the_threshold(spark, outsiders_first):
    """Variants of one text, some linked through others and some with nobody; one id has two texts."""
    draw = random.Random(3)
    base = [f"w{draw.randrange(500)}" for _ in range(120)]
    texts = []
    changes = [k % 13 for k in range(150)]
    for n in sorted(changes, reverse=True) if outsiders_first else changes:
        words = list(base)
        for at in draw.sample(range(len(words)), n):
            words[at] = f"own{draw.randrange(10**6)}"
        texts.append(" ".join(words))
    sets = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in (t.split() for t in texts)]
    group = list(range(len(texts)))
    for a in group:
        for b in range(a):
            if group[a] != group[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    assert 10 < len(set(group)) < len(group)
    twice = [(0, " ".join(f"else{n}" for n in range(400)))]
    docs = spark.createDataFrame([*enumerate(texts), *twice], "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in neardup.link_near_duplicates(docs).collect()} == dict(enumerate(group))


def test_a_run_goes_on_from_its_last_stored_stage(spark, scratch, monkeypatch):
    """The third of four stages breaks off at first, once before and once while it writes."""
    spark.range(5).withColumnRenamed("id", "doc_id").write.parquet(f"{scratch}/documents.parquet")
    called, failures = [], ["before", "while"]

    def stage(name):
        def add(spark, docs, folder):
            called.append(name)
            if name == "c" and failures:
                if failures.pop(0) == "before":
                    raise RuntimeError("stopped")
                return docs.select(F.raise_error(F.lit("stopped")).alias("doc_id"))
            return docs.withColumn(name, F.lit(len(called)))

        return name, add

    monkeypatch.setattr(corpus_pipeline, "STAGES", [stage(name) for name in "abcd"])
    name = f"run-{os.path.basename(scratch)}"
    for _ in range(2):
        with pytest.raises(Exception, match="stopped"):
            corpus_pipeline.run(spark, scratch, name)
    result = corpus_pipeline.run(spark, scratch, name)
    assert called == list("abcccd") and result.columns == ["doc_id", *"abcd"] and result.count() == 5
    corpus_pipeline.run(spark, scratch)
    assert called == list("abcccdabcd")


def test_columns_of_any_name_pass_near_duplicates(spark):
    docs = spark.createDataFrame([(1, "one", 7, 8), (2, "two", None, 9)], "doc_id long, text string, _row int, key int")
    left = corpus_pipeline.without_near_duplicates(spark, docs, "")
    assert left.columns == docs.columns and sorted(map(tuple, left.collect())) == [(1, "one", 7, 8), (2, "two", None, 9)]


def test_one_row_of_each_group_of_near_duplicates_stays(spark):
    one, other = (" ".join(f"{w}{n}" for n in range(30)) for w in "ab")
    rows = [(5, one), (5, one), (None, one), (3, one), (5, other), (None, other), (None, "alone"), (7, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    left = corpus_pipeline.without_near_duplicates(spark, docs, "").collect()
    assert sorted(map(tuple, left), key=str) == sorted([(3, one), (5, other), (None, "alone"), (7, None)], key=str)


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(100, 130)] + [(7, k) for k in range(1, 60)] + [(5, 5), (None, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert {got[k] for k in range(100, 131)} == {100} and {got[k] for k in range(1, 60)} == {1}


def test_mixture_reaches_its_budgets(spark, docs, nothing):
    leaves = spark.createDataFrame([("a", "x", 100), ("a", "y", 10), ("b", "z", 1000)], "d string, s string, supply long")
    got = mixing.leaf_budgets(leaves, ["d", "s"], {"a": 1.0, "b": 1.0}, 200, 2).collect()
    # y runs short at 20 tokens and x takes over its share; b need not help.
    assert {r.s: r.tokens for r in got} == {"x": 80, "y": 20, "z": 100}
    mixed = mixing.mix(docs, queries.tokenizer_file(), [F.col("lang"), F.col("source")], {"en": 2.0})
    assert mixed.columns == docs.columns
    again = mixing.mix(docs.repartition(5), queries.tokenizer_file(), [F.col("lang"), F.col("source")], {"en": 2.0})
    assert sorted((r.doc_id, r.epoch) for r in mixed.collect()) == sorted((r.doc_id, r.epoch) for r in again.collect())
    assert mixing.mix(nothing, queries.tokenizer_file(), [F.col("lang")], {}).count() == 0


def test_mixture_tells_all_level_values_apart(spark):
    """NULL, empty text and slashes in the levels; budgets against a loop over the same tree."""
    leaves = [("a", "b/c", 500), ("a/b", "c", 300), (None, "x", 200), ("", "x", 200), ("a", None, 40), ("a", "", 60)]
    table = spark.createDataFrame(leaves, "d string, s string, supply long")
    got = {(r.d, r.s): r.tokens for r in mixing.leaf_budgets(table, ["d", "s"], {"a": 2.0}, 1000, 1).collect()}

    def deal(budget: float, children: dict) -> dict:
        """Children as weight and capacity; those that run short give all they have."""
        shares, left = {}, dict(children)
        while left:
            per_weight = budget / sum(w for w, _ in left.values())
            short = {k: c for k, (w, c) in left.items() if c <= per_weight * w}
            if not short:
                return shares | {k: per_weight * w for k, (w, _) in left.items()}
            shares |= short
            budget -= sum(short.values())
            left = {k: v for k, v in left.items() if k not in short}
        return shares

    supply = Counter()
    for d, _, n in leaves:
        supply[d] += n
    domains = deal(1000, {d: (2.0 if d == "a" else 1.0, n) for d, n in supply.items()})
    want = {(d, s): int(x) for d in domains
            for s, x in deal(domains[d], {s: (1.0, n) for e, s, n in leaves if e == d}).items()}
    assert got == want and len(got) == len(leaves)

    rows = [(k, "stone river " * 5, d, s) for k, (d, s, _) in enumerate(leaves)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, d string, s string")
    mixed = mixing.mix(docs.withColumn("epoch", F.lit(0)), queries.tokenizer_file(), [F.col("d"), F.col("s")], {})
    assert max(Counter((r.doc_id, r.epoch) for r in mixed.collect()).values()) == 1


def test_url_filters(spark):
    rules = [urls.rule("allow", "org/"), urls.rule("block", "bad.org/x"), urls.rule("block", "com/de/")]
    canonical = '<link rel="canonical" href="http://www.bad.org/x/1">'
    pages = [
        (1, "http://A.Org/Path?q#f", None, "a.org", "/Path", "org/", "allow"),
        (2, "http://www.bad.org/x/1", None, "www.bad.org", "/x/1", "bad.org/x", "block"),
        (3, "https://mirror.net/1", canonical, "mirror.net", "/1", None, "block"),
        (4, "https://kept.org/1", canonical, "kept.org", "/1", "org/", "allow"),
        (5, "http://other.net", None, "other.net", "", None, "allow"),
        (6, None, None, "", "", None, "allow"),
        (7, "no address", canonical, "", "", None, "allow"),
        (7, "no address", canonical, "", "", None, "allow"),
    ]
    df = spark.createDataFrame([(p[:3]) for p in pages], "page_id long, url string, html string")
    got = sorted(map(tuple, urls.filter_urls(df, rules).collect()), key=str)
    assert got == sorted(((p[0], *p[3:]) for p in pages), key=str)
    assert urls.filter_urls(df.limit(0), rules).count() == 0


def test_relative_links_of_pages(spark):
    rules = [urls.rule("block", "bad.org/x/")]
    link, refresh = '<link rel="canonical" href="{}">', '<meta http-equiv="refresh" content="0; url={}">'
    pages = [
        ("https://bad.org/a/b/1?q#f", link.format("/x/1")),
        ("https://bad.org/a/b/2", refresh.format("../../x/2")),
        ("https://bad.org/3", refresh.format("x/3")),
        ("https://bad.org", link.format("./x/./4?from=http://other.net/")),
        ("https://mirror.net/5", link.format("//bad.org/x/5")),
        ("https://mirror.net/6", '<base href="//bad.org/x/">' + refresh.format("6")),
        ("https://good.org/7", link.format("/x/7")),
        ("https://good.org/8", link.format("#top") + refresh.format("mailto:bad.org/x/8")),
        ("https://good.org/9", None),
    ]
    df = spark.createDataFrame([(k, *p) for k, p in enumerate(pages)], "page_id long, url string, html string")
    got = {r.page_id: r.verdict for r in urls.filter_urls(df, rules).collect()}
    assert got == {k: "block" if k < 6 else "allow" for k in range(len(pages))}
    cases = [("?p=2", "http://a/b/c?p=2"), ("../../d/..", "http://a/"), ("d#e", "http://a/b/d#e"), ("HTTP://z", "HTTP://z")]
    links = spark.createDataFrame(cases, "target string, want string")
    for r in links.select("want", urls.absolute_url(F.col("target"), F.lit("http://a/b/c?q")).alias("got")).collect():
        assert r.got == r.want


def test_pages_of_unclosed_tags_take_linear_time(spark):
    # Made-up pages: a megabyte of tags without an end, of addresses without one, and a good link after them.
    link = '<link rel="canonical" href="http://bad.org/x">'
    pages = [("http://a.net/1", "<link rel=" * 100_000 + link), ("http://b.net/1", f"<link {'href= ' * 200_000}"),
             (f"http://c.net{'/' * 200_000}1?{'&' * 200_000}2", "<meta " * 200_000), ("http://d.net/1", "<base <link>" + link)]
    df = spark.createDataFrame([(k, *p) for k, p in enumerate(pages)], "page_id long, url string, html string")
    began = time.monotonic()
    got = {r.page_id: r.verdict for r in urls.filter_urls(df, [urls.rule("block", "bad.org/x")]).collect()}
    assert got == {0: "block", 1: "allow", 2: "allow", 3: "block"}
    assert time.monotonic() - began < 60


def test_quality_counts_match_brute_force(docs, nothing, texts):
    for r in cleaning.judge_quality(docs).collect():
        text = texts[r.doc_id] or ""
        words = WORD.findall(text)
        runs = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        often = Counter(runs)
        covered = {j for k, run in enumerate(runs) if often[run] > 1 for j in range(k, k + 8)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert (r.n_words, r.word_chars) == (len(words), sum(map(len, words)))
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
        assert r.n_dup_lines == len(lines) - len(set(lines))
        assert r.n_repeat_words == len(covered)
        assert r.base_failed == (len(words) < 20 or 100 * len(covered) > 30 * len(words))
        assert not (r.base_failed and r.kept)
    assert cleaning.judge_quality(nothing).count() == 0


def test_notices_do_not_run_on_into_the_next_text(spark):
    # Made-up texts; joined end to end, the first two would spell a notice.
    words = " ".join(f"word{k}" for k in range(30))
    texts = [f"{words} all rights", f" reserved {words}", f"{words} all rights reserved"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    assert {r.doc_id: r.kept for r in cleaning.judge_quality(df).collect()} == {0: True, 1: True, 2: False}


def test_failed_lines_are_taken_out(spark, docs, texts):
    # Made-up pages with site notices, menu bars and repeated lines.
    notice, menu = "© Nobody. All rights reserved.", "Home | News | About"
    cases = [
        (f"{menu}\nA été line.\n\n{notice}\nThe end.", "A été line.\n\nThe end."),
        (f"One.\nTwo.\nOne.\n{notice}", "One.\nTwo."),
        (f"{notice}\n", ""),
        (f"{menu}\n{notice}", ""),
        ("\n", "\n"),
        ("", ""),
        (None, ""),
        (f"{notice}\n\nLast.\n", "\nLast.\n"),
    ]
    df = spark.createDataFrame([(k, text) for k, (text, _) in enumerate(cases)], "doc_id long, text string").coalesce(1)
    assert {r.doc_id: r.text for r in cleaning.judge_quality(df).collect()} == {k: want for k, (_, want) in enumerate(cases)}
    for r in cleaning.judge_quality(docs).where("n_dup_lines = 0 AND n_symbols = 0 AND kept").collect():
        assert r.text == texts[r.doc_id]


def test_archives_round_trip(spark, scratch):
    pages = [(1, "http://a/1", "same"), (2, "http://a/2\n", "same"), (3, None, None), (4, "http://a/é", ""), (5, "u", "<p>ß</p>")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    warc.write_archives(df, scratch, roll_bytes=300)
    rows = {r.page_id: r for r in warc.read_archives(spark, scratch).collect()}
    for page_id, _, html in pages:
        data = (html or "").encode()
        assert rows[page_id].payload_bytes == len(data)
        assert rows[page_id].payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert bytes(rows[rows[page_id].refers_to or page_id].payload) == data
    assert {k: r.refers_to for k, r in rows.items()} == {1: 2, 2: None, 3: 4, 4: None, 5: None}
    assert len([f for f in os.listdir(scratch) if f.endswith(".warc.gz")]) > 1
    assert not [f for f in os.listdir(scratch) if f.startswith(".pages")]
    warc.write_archives(df.limit(0), f"{scratch}/none")
    assert warc.read_archives(spark, f"{scratch}/none").count() == 0


def test_archives_of_pages_that_share_an_id(spark, scratch):
    pages = [(1, "a", "same"), (1, "b", "same"), (1, "c", "other"), (0, "d", "same"), (None, "e", "same")]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), scratch, roll_bytes=1)
    read = warc.read_archives(spark, scratch)
    assert read.rdd.getNumPartitions() == len(pages)
    got = {(r.page_id, r.url, r.record_type, r.refers_to) for r in read.collect()}
    assert got == {(1, "a", "response", None), (1, "b", "response", None), (1, "c", "response", None),
                   (0, "d", "revisit", 1), (None, "e", "revisit", 1)}


def test_damaged_payloads_are_found():
    good = warc.record(1, "http://a/1", b"payload", None, "2020-01-01T00:00:00Z")
    assert [r[-1] for r in warc.records_of(io.BytesIO(good))] == [b"payload"]
    with pytest.raises(ValueError, match="damaged"):
        list(warc.records_of(io.BytesIO(good.replace(b"payload\r\n", b"pAyload\r\n"))))


def test_archives_go_where_spark_would_write(spark):
    assert warc.archive_uri(spark, "s3a://bucket/pages") == "s3://bucket/pages"
    assert warc.archive_uri(spark, "/some/pages") == warc.archive_uri(spark, "file:/some/pages") == "file:///some/pages"


def test_toxicity_on_held_out_rows(spark):
    # Made-up labels: an insult counts only together with the name of a group.
    draw, rows = random.Random(3), []
    for k in range(1500):
        parts = [draw.choice(["tree", "house", "sky", "walk"]) for _ in range(12)]
        insult, group = draw.random() < 0.5, draw.random() < 0.5
        parts += ["oaf"] * insult + ["Martians"] * group
        draw.shuffle(parts)
        rows.append((k, " ".join(parts), int(insult and group)))
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scored = toxicity.score_documents(df.select("doc_id", "text"), df.select("doc_id", "toxic")).join(df, "doc_id")
    out = [r for r in scored.collect() if r.held_out]
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in out) and len(out) > 200
    assert sum(r.predicted == r.toxic for r in out) > 0.97 * len(out)


def test_toxicity_of_words_that_tell_nothing_alone(spark):
    """Made-up labels: exactly one of two words makes a text toxic, among 3,000 others."""
    draw = random.Random(5)
    others = ["".join(draw.choice("abcdefghij") for _ in range(8)) for _ in range(3000)]
    rows = []
    for k in range(4000):
        one, other = draw.random() < 0.5, draw.random() < 0.5
        rows.append((k, " ".join(draw.sample(others, 25) + ["oaf"] * one + ["Martians"] * other), int(one != other)))
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scored = toxicity.score_documents(df, df.select("doc_id", "toxic")).join(df, "doc_id").where("held_out")
    right = scored.agg(F.avg((F.col("predicted") == F.col("toxic")).cast("int"))).first()[0]
    assert right > 0.97


def test_toxicity_of_odd_rows(spark):
    # Made-up texts; one document has several labels and several rows, one is very long.
    rows = [(k, "you oaf" if k % 2 else "fine day") for k in range(300)]
    odd = [(1, "you oaf"), (None, None), (1000, ""), (1001, "fine day " * 300_000 + "oaf"), (1002, "\U0001f600 ß")]
    labels = [(k, k % 2) for k in range(300)] + [(1, 0), (1, None), (None, 1), (5000, 1)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string").withColumn("toxic", F.lit("other"))
    got = toxicity.score_documents(docs, spark.createDataFrame(labels, "doc_id long, toxic int")).collect()
    assert len(got) == len(rows + odd) and all(0 <= r.score <= 1 for r in got)
    assert all(r.predicted == r.doc_id % 2 for r in got if r.doc_id is not None and r.doc_id < 300)
    assert len({r.score for r in got if r.doc_id in (None, 1000, 1002)}) == 1


def test_toxicity_without_labels(docs, spark):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert {r.predicted for r in toxicity.score_documents(docs, none).collect()} == {0}


@pytest.mark.parametrize("docs_of_range", [fingerprint.MAX_RANGE_DOCS, 4])
def test_fingerprints(docs, nothing, texts, docs_of_range, monkeypatch):
    # The second run has more ranges and sets their bounds by a share of the ids.
    monkeypatch.setattr(fingerprint, "MAX_RANGE_DOCS", docs_of_range)
    monkeypatch.setattr(fingerprint, "IDS_PER_RANGE", 64 if docs_of_range > 4 else 1)
    rows = {r.doc_id: r for r in fingerprint.fingerprints(docs).collect()}
    for k, text in enumerate(texts):
        text, after = text or "", texts[(k + 1) % len(texts)] or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        assert rows[k].n_chars == len(text)
        assert rows[k].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= rows[k].near_edited <= 1 and 0 <= rows[k].near_next <= 1
    assert rows[3].fingerprint == rows[68].fingerprint != rows[4].fingerprint
    assert fingerprint.fingerprints(nothing).count() == 0


def test_fingerprint_ignores_the_order_of_paragraphs(spark):
    df = spark.createDataFrame([("One line.\nAnother one.",), ("Another one.\nOne line.",)], "text string")
    assert df.select(fingerprint.as_text(fingerprint.paragraph_sum(F.col("text")))).distinct().count() == 1


def test_fingerprints_of_rows_with_equal_ids(spark):
    rows = [(1, "b"), (1, "a"), (2, "c"), (None, "n"), (1, "a")]
    got = fingerprint.fingerprints(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    # In order: n, a, a, b, c. One character has no half, so no text is edited.
    assert sorted((r.doc_id or 0, r.near_edited, r.near_next == 1) for r in got) == [
        (0, 1.0, False), (1, 1.0, False), (1, 1.0, False), (1, 1.0, True), (2, 1.0, False)]


def test_likeness_of_very_long_texts(spark):
    distinct = "".join(f"row {n}\n" for n in range(40_000))
    texts = [distinct, "A short one.", "0\n" * 40_000, "Another short one."]
    rows = fingerprint.fingerprints(spark.createDataFrame(enumerate(texts), "doc_id long, text string")).collect()
    near = {r.doc_id: (r.near_edited, r.near_next) for r in rows}
    # Half of the distinct lines stay, which makes 0.7; equal lines stay alike however many there are.
    assert 0.6 < near[0][0] < 0.8 and near[2][0] > 0.99
    assert near[0][1] < 0.4 and near[2][1] < 0.4


def test_fingerprints_are_updated_by_paragraph(spark):
    texts = ("One line.\nAnother one.\nThe last.", "Another one.", "One line.\nThe last.")
    df = spark.createDataFrame([texts], "whole string, part string, rest string")
    whole, part, rest = (fingerprint.paragraph_sum(F.col(c)) for c in df.columns)
    changed = df.select(
        (fingerprint.without_paragraphs(whole, part) == rest).alias("less"),
        (fingerprint.with_paragraphs(rest, part) == whole).alias("more"),
    )
    assert tuple(changed.first()) == (True, True)
