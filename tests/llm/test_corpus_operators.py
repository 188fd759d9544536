"""Corpus operators against brute force, exact round trips and held-out accuracy, on rows made up here."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchlens.llm import exact_dedup, main_text, mixing, near_duplicates, nearest, packing, quality, repeats, toxicity, warc
from matchlens.llm.components import connected_components
from matchlens.llm.labelled import held_out
from matchlens.sources.tables import read_table

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long, keep_id string, home string"
WORDS = ["river", "stone", "é", "cloud", "the", "of", "green", "under", "walks", "quiet", "house", "seven", "light", "paper"]


def words(seed: int, n: int) -> list[str]:
    draw = random.Random(seed)
    return [draw.choice(WORDS) + str(draw.randrange(30)) for _ in range(n)]


def table(spark, texts: dict):
    rows = [(i, t, None if i % 7 == 0 else "en", f"s{i % 3}", 0, "x", "y") for i, t in texts.items()]
    return spark.createDataFrame(rows, DOCUMENT)


@pytest.fixture(scope="module")
def texts():
    made = {i: " ".join(words(i, 60)) for i in range(1, 25)}
    passage = " ".join(words(99, 20))
    made |= {30: made[1], 31: made[1], 32: None, 33: "", 34: " ", 35: "one", 36: "one", 37: "a a " * 4000}
    made |= {40: made[2] + " " + passage, 41: passage + " " + made[3], 42: "x" + passage[5:80] + "y"}
    changed = made[4].split()
    changed[10] = "other"
    return made | {43: " ".join(changed), 44: " ".join([*changed, "end"])}


def test_exact_copies(spark, scratch, texts):
    documents = table(spark, texts)
    found = exact_dedup.find_copies(documents, exact_dedup.index_texts(documents, scratch, bucket_rows=4)).collect()
    groups = {}
    for i, t in texts.items():
        groups.setdefault(t or "", []).append(i)
    assert len(found) == len(texts)
    for r in found:
        group = groups[texts[r.doc_id] or ""]
        digest = hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest()
        assert (r.keep_id, r.group_size, r.kept, r.text_sha256) == (max(group), len(group), r.doc_id == max(group), digest)
    kept = exact_dedup.drop_copies(documents, f"{scratch}/again")
    assert kept.columns == documents.columns
    assert {r.doc_id for r in kept.collect()} == {max(g) for g in groups.values()}


def test_the_directory_doubles_until_buckets_fit(spark, scratch):
    documents = table(spark, {i: f"text {i}" for i in range(1000)})
    index = exact_dedup.index_texts(documents, scratch, bucket_rows=10)
    sizes = index.entries.groupBy("bucket").count().collect()
    assert sum(r["count"] for r in sizes) == 1000 and max(r["count"] for r in sizes) <= 10
    assert len({r.bucket.depth for r in sizes}) > 1


def test_repeated_passages(spark, texts):
    seen, expected = set(), {}
    for i in sorted(texts):
        data = (texts[i] or "").encode()
        windows = [data[s : s + 50] for s in range(len(data) - 49)]
        cut = np.zeros(len(data), bool)
        for s, w in enumerate(windows):
            if w in seen:
                cut[s : s + 50] = True
        seen.update(windows)
        expected[i] = (len(data), int(cut.sum()), bytes(b for b, c in zip(data, cut) if not c))
    found = repeats.remove_repeats(table(spark, texts), home_bytes=5000).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, bytes(r.kept)) for r in found} == expected


def test_near_duplicates(spark, scratch, texts):
    base = words(500, 80)
    group = {1000 + i: " ".join([*base, f"tail{i}"]) for i in range(300)}  # more than one block of near copies
    texts = texts | group
    grams = {}
    for i, t in texts.items():
        w = (t or "").lower().split()
        grams[i] = {tuple(w[j : j + 5]) for j in range(max(1, len(w) - 4))} if w else set()
    found = {r.doc_id: r for r in near_duplicates.near_duplicates(table(spark, texts), scratch).collect()}
    assert len(found) == len(texts)
    for i, own in grams.items():
        links = [j for j, other in grams.items() if j != i and own and len(own & other) >= 0.8 * len(own | other)]
        assert found[i].links == len(links), i
        assert all(found[j].class_id == found[i].class_id for j in links)
        assert links or found[i].class_id == i
    kept = near_duplicates.drop_near_duplicates(table(spark, texts), f"{scratch}/again").collect()
    assert {r.doc_id for r in kept} == {r.class_id for r in found.values()}


def test_pairs_at_the_threshold_meet_in_split_buckets():
    draw, runs, met = np.random.default_rng(8), near_duplicates.runs_for(0.999, 0.8), 0
    for _ in range(2000):
        tokens = draw.integers(0, 2**32, 100, np.uint32)  # 80 shared and 10 of each set's own
        one, other = (near_duplicates.paths(t, runs)[:, -1] for t in (tokens[:90], np.delete(tokens, np.s_[80:90])))
        met += bool((one == other).any())
    assert met >= 0.995 * 2000


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {i: 0 for i in range(41)} | {100: 100, 101: 100}


def test_packing_round_trip(spark, scratch, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, pieces = Tokenizer.from_file(path), {}
    packed = packing.write_buckets(packing.pack(table(spark, texts), path, longest=64), f"{scratch}/buckets")
    rows = packed.collect()
    assert {f"length={r.length}" for r in rows} == {name for name in os.listdir(f"{scratch}/buckets") if "=" in name}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length <= 64 and r.length & (r.length - 1) == 0 and r.start == len(pieces.get(r.doc_id, []))
        pieces.setdefault(r.doc_id, []).extend(ids)
    assert len({r.sequence_id for r in rows}) == len(rows)
    assert pieces == {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for i, t in texts.items()}


def test_mixture_meets_its_targets(spark):
    rows = [(i, "word " * (1 + i % 5), "en" if i % 4 else None, "big" if i % 10 else "small", 0, "x", "y") for i in range(2000)]
    found = mixing.inclusion(spark.createDataFrame(rows, DOCUMENT), mixing.topic_of(F.col("text"))).collect()
    for margin in ("source", "lang"):
        tokens, expected = Counter(), Counter()
        for r in found:
            tokens[r[margin]] += r.tokens
            expected[r[margin]] += r.tokens * r.probability
        goals = {g: n**0.8 for g, n in tokens.items()}
        for g in goals:
            assert expected[g] / sum(expected.values()) == pytest.approx(goals[g] / sum(goals.values()), rel=0.01)
    assert max(r.probability for r in found) == pytest.approx(1)
    assert sum(r.selected for r in found) == pytest.approx(sum(r.probability for r in found), rel=0.1)


def test_a_tiny_source_does_not_shrink_the_mixture(spark):
    sizes = {"a": 2_000_000_000, "b": 1_000_000_000, "c": 1_000_000_000, "tiny": 2_000}
    cells = spark.createDataFrame([(s, "en", "prose", n) for s, n in sizes.items()], "source string, lang string, topic string, tokens long")
    found = {r.source: r.probability for r in mixing.cell_probabilities(cells, mixing.EXPONENTS).collect()}
    assert found["tiny"] == found["b"] == 1
    goals = {s: sizes[s] ** 0.8 for s in "abc"}
    kept = {s: sizes[s] * found[s] for s in "abc"}
    assert sum(kept.values()) > 0.9 * sum(sizes.values())
    for s in "abc":
        assert kept[s] / sum(kept.values()) == pytest.approx(goals[s] / sum(goals.values()), rel=0.01)


def test_targets_that_contradict_each_other_give_a_warning(spark):
    rows = [("a", "en", 100, 100.0), ("b", "en", 100, 100.0), ("c", "de", 100, 100.0)]
    cells = spark.createDataFrame(rows, "source string, lang string, tokens long, weight double")
    with pytest.warns(UserWarning, match="off its target share"):
        mixing.rake(cells, {m: F.pow(F.sum("tokens"), F.lit(0.8)) for m in ("source", "lang")}, max_sweeps=2)


def test_held_out_accuracy(spark, sf01):
    documents, labels = read_table(spark, sf01, "documents"), read_table(spark, sf01, "labels")
    for label, job, least in (("quality", quality.quality_scores, 0.95), ("toxic", toxicity.toxicity_scores, 0.9)):
        unseen = job(spark, sf01).join(labels, "doc_id").where(held_out(F.col("doc_id")))
        right = unseen.agg(F.avg((F.col("predicted") == F.col(label)).cast("double"))).first()[0]
        assert right >= least, label
    assert {r.doc_id for r in quality.drop_low_quality(documents, labels).collect()} == {
        r.doc_id for r in quality.quality_scores(spark, sf01).where("predicted = 1").collect()
    }


def test_archives_round_trip(spark, scratch):
    html = {1: "<p>é</p>" * 200, 2: "<p>é</p>" * 200, 3: "short", 4: "short", 5: None, 6: "a\r\n\r\nWARC/1.1\r\nb\n" * 100}
    pages = spark.createDataFrame([(i, f"http://x/{i} \n", t) for i, t in html.items()], "page_id long, url string, html string")
    warc.write_archives(pages, f"{scratch}/streams")
    records = warc.read_records(warc.normalise_archives(spark, f"{scratch}/streams", f"{scratch}/records")).collect()
    found = {int(r.record_id[10:-1]): r for r in records}
    for i, t in html.items():
        data = (t or "").encode()
        assert (found[i].payload_bytes, found[i].payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert found[i].record_type == "revisit" if i == 1 else bytes(found[i].payload) == data
    assert found[1].refers_to == "<urn:page:2>"


def test_main_text_of_marked_and_unmarked_pages():
    line = "The committee met on Tuesday to consider the plan in detail, and decided that it should go ahead this year."
    marked = f"<body><nav><ul><li><a href=/>Home</a><li><a href=/b>News</a></ul></nav><div class=ad>Buy.</div><article><h1>A title</h1><p>{line}</p><p>{line}</p></article><footer>Contact</footer>"
    model = [part.tolist() for part in main_text.potentials(list(main_text.count_labels([marked] * 50).items()))]
    inner = f"<article><h1>T &amp; U</h1><p>{line}<div class=ad><p>{line}</div><ul><li>one<li>two</ul><section id=comments><p>{line}</section></article>"
    assert main_text.extract(inner, *model).split("\n\n") == ["T & U", line, "one", "two"]
    unmarked = f"<div id=top-nav><a href=/>Home</a></div><div><h1>Title</h1><p>{line}</p><p>{line}</p></div><div class=sidebar><p>{line}</p></div>"
    assert main_text.extract(unmarked, *model).split("\n\n") == ["Title", line, line]
    assert main_text.extract(None, *model) == main_text.extract("<script>x", *model) == ""


def test_names_alone_do_not_drop_an_article():
    line = "The committee met on Tuesday to consider the plan in detail, and decided that it should go ahead this year."
    marked = f"<body><nav><ul><li><a href=/>Home</a><li><a href=/b>News</a></ul></nav><article><h1>A title</h1><p>{line}</p><p>{line}</p></article><footer>Contact</footer>"
    model = [part.tolist() for part in main_text.potentials(list(main_text.count_labels([marked] * 50).items()))]
    article = f'<h1>Title</h1><p>{line}</p><h2 id="legal-status">Status</h2><p>{line}</p><section id="related-work"><p>{line}</p></section>'
    whole = ["Title", line, "Status", line, line]
    for page in (
        f'<html class="no-ad"><body class="right-sidebar"><article class="post comments-open">{article}</article></body></html>',
        f'<body class="right-sidebar"><main id="search">{article}</main></body>',
    ):
        assert main_text.extract(page, *model).split("\n\n") == whole
    prose = f"<p>{line}</p>" * 8
    assert main_text.extract(f'<body><div class="social">{prose}</div></body>', *model).split("\n\n") == [line] * 8


@pytest.fixture(scope="module")
def page_model():
    line = "The committee met on Tuesday to consider the plan in detail, and decided that it should go ahead this year."
    marked = f"<body><nav><ul><li><a href=/>Home</a><li><a href=/b>News</a></ul></nav><article><h1>A title</h1><p>{line}</p><p>{line}</p></article><footer>Contact</footer>"
    return [part.tolist() for part in main_text.potentials(list(main_text.count_labels([marked] * 50).items()))]


@pytest.mark.parametrize("paragraphs", [1, 2, 8, 16])
@pytest.mark.parametrize("name", ["id=comments", "class=advert", "class='left sidebar'", "class=related", "class=cookie-notice"])
def test_page_furniture_is_dropped_however_much_prose_it_holds(page_model, name, paragraphs):
    line = "The committee met on Tuesday to consider the plan in detail, and decided that it should go ahead this year."
    other = "A reader says that this is not how it was at all, and that everybody who was there would tell you the same."
    article, part = f"<h1>Title</h1>{f'<p>{line}</p>' * 5}", f"<div {name}>{f'<p>{other}</p>' * paragraphs}</div>"
    for page in (
        f"<body><article>{article}</article>{part}</body>",
        f"<body><article>{article}{part}</article></body>",
        f"<body><div>{article}</div>{part}</body>",
        f"<body><div>{article}{part}</div></body>",
        f"<body><div class=with-sidebar><article>{article}</article>{part}</div></body>",
        f"<body><div class=with-sidebar><div>{article}</div>{part}</div></body>",
    ):
        assert main_text.extract(page, *page_model).split("\n\n") == ["Title", *[line] * 5], page[:60]


def test_marginals_equal_those_of_all_labellings(page_model):
    edges, looks = page_model
    pages = ["<div><p>One.<a href=/>two</a></div><nav>x</nav>", "<article><h1>T</h1><div class=ad>b</div></article>y", "<ul><li>a<li>b</ul><p>c"]
    for html in pages:
        kinds, parents, _ = main_text.parse(html)
        marked = main_text.marked_parts(kinds, parents)
        sums = np.zeros((len(kinds), 2))
        for labels in itertools.product((0, 1), repeat=len(kinds) - 1):
            labels, weight = (0, *labels), 1.0
            for i in range(1, len(kinds)):
                weight *= edges[marked[parents[i]]][main_text.child_marks(kinds[i])][labels[parents[i]]][labels[i]]
                weight *= 1 if marked[i] else looks[labels[i]][kinds[i]]
            sums[np.arange(len(kinds)), labels] += weight
        assert main_text.content_marginals(kinds, parents, edges, looks) == pytest.approx((sums[:, 1] / sums.sum(axis=1)).tolist())


@pytest.mark.parametrize("piece", [" ", "\n", "a", "<x ", '<a b="', "<script ", "<div>", "</p>", "<!", "&amp", "a@", "|"])
def test_hostile_pages_take_seconds(page_model, piece):
    start = time.monotonic()
    main_text.extract(f"<p>One.</p>{piece * (1_000_000 // len(piece))}", *page_model)
    assert time.monotonic() - start < 10


def test_drawings_formulas_and_objects_leave_the_text_around_them():
    def text(html):
        return " ".join(main_text.parse(html)[2].values())

    assert text('<header><svg class="icon"/></header><p>One</p><svg><path d="M0"/><text>x</text></svg><p>two</p>') == "One two"
    assert text("<svg viewBox='0 0 1 1'><path d='M0'><p>One</p><svg><text>x</text></svg><p>two</p>") == "One two"
    assert text("<p>As <math><mi>a</mi><mo>=</mo><mi>b</mi></math> holds</p>") == "As a=b holds"
    assert text("<p>One <object data=a.pdf>fallback</object></p><object data=b><p>two</p>") == "One fallback two"
    assert text("<template><p>x</p></template><p>One</p><script>x") == "One"


def test_nearest_vectors(spark, scratch):
    draw = np.random.default_rng(3)
    vectors = draw.standard_normal((600, 32))
    vectors[10:20] = vectors[9]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(1000, None), (1001, [0.0] * 32), (1002, [float("nan")] * 32), (1003, [1.0, 2.0])]
    found = nearest.search(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 9, scratch).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for q in range(9, 600, 50):
        scores = np.round(unit @ unit[q], 12)
        best = [int(i) for i in np.lexsort((np.arange(600), -scores)) if i != q][:5]
        hits += len({r.vec_id for r in found if r.query_id == q} & set(best))
    assert hits >= 0.9 * 5 * 12 and len(found) == 5 * 12


def test_nearest_vectors_over_several_shelves_and_lanes(spark, scratch, monkeypatch):
    for name, value in {"VECTOR_BLOCK": 40, "QUERY_BLOCK": 10, "SHELF": 3, "LANE": 2, "HELD_ESTIMATES": 300, "LIKELY": 2}.items():
        monkeypatch.setattr(nearest, name, value)
    vectors = np.random.default_rng(4).standard_normal((900, 16))
    vectors[100:140] = vectors[99]  # more equal vectors than are asked for
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] * 2 + [(2000, [1.0, 2.0]), (2001, [2.0, 1.0])]
    found = nearest.search(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0, scratch, 3)
    found = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in found.collect()}
    unit, hits = vectors / np.linalg.norm(vectors, axis=1, keepdims=True), 0
    for q in range(0, 900, 20):
        scores = np.round(unit @ unit[q], 12)
        best = [int(i) for i in np.lexsort((np.arange(900), -scores)) if i != q][:3]
        for rank, i in enumerate(best, 1):
            hits += found[q, rank][0] == i
            assert found[q, rank][1] <= scores[i] + 1e-9
    assert [found[100, rank][0] for rank in (1, 2, 3)] == [99, 101, 102]
    assert found[2000, 1] == (2001, pytest.approx(0.8)) and len(found) == 45 * 3 + 1
    assert hits >= 0.95 * 45 * 3


def test_empty_tables(spark, scratch):
    none = spark.createDataFrame([], DOCUMENT)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert exact_dedup.drop_copies(none, f"{scratch}/1").count() == 0
    assert repeats.remove_repeats(none).count() == 0
    assert near_duplicates.near_duplicates(none, f"{scratch}/2").count() == 0
    assert mixing.sample_mixture(none).count() == 0
    assert quality.drop_low_quality(none, labels).count() == 0
    assert packing.pack(none, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).count() == 0
    assert nearest.search(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.col("vec_id") > 0, f"{scratch}/3").count() == 0
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert main_text.main_texts(pages, main_text.train(pages)).count() == 0
    warc.write_archives(pages, f"{scratch}/4")
    assert warc.read_records(warc.normalise_archives(spark, f"{scratch}/4", f"{scratch}/5")).count() == 0


@pytest.fixture(scope="module")
def untidy(spark, texts):
    """The texts with some rows twice, rows without an id, and a row without any value."""
    more = {i: texts[i] for i in (2, 30, 40, 41, 43)}
    unnamed = spark.createDataFrame([(None, texts[1], None, None, None, None, None), (None,) * 7], DOCUMENT)
    return table(spark, texts).union(table(spark, more)).union(unnamed)


def test_exact_copies_of_repeated_rows(spark, scratch, texts, untidy):
    other = table(spark, {31: "another text under a used id"})
    kept = Counter((r.doc_id, r.text) for r in exact_dedup.drop_copies(untidy.union(other), scratch).collect())
    last = {t or "": i for i, t in sorted(texts.items())}
    named = Counter({(i, t or ""): 1 for t, i in last.items()} | {(31, "another text under a used id"): 1})
    assert Counter({(i, t or ""): n for (i, t), n in kept.items() if i is not None}) == named
    assert sum(n for (i, _), n in kept.items() if i is None) == 2


def test_repeated_passages_of_repeated_rows(spark, texts, untidy):
    once = {r.doc_id: r[1:] for r in repeats.remove_repeats(table(spark, texts), home_bytes=5000).collect()}
    found = repeats.remove_repeats(untidy, home_bytes=5000).collect()
    assert len(found) == untidy.count()
    assert all(r[1:] == once[r.doc_id] for r in found if r.doc_id is not None)
    assert all(r.n_removed == 0 for r in found if r.doc_id is None)


def test_near_duplicates_of_repeated_rows(spark, scratch, texts, untidy):
    found = near_duplicates.near_duplicates(untidy, scratch).collect()
    assert len(found) == untidy.count()
    links = {r.doc_id: (r.class_id, r.links) for r in found if r.doc_id is not None}
    # 4, 43 (twice) and 44 are alike, as are 1, 30 (twice), 31 and the row without an id.
    assert [links[i] for i in (4, 43, 44)] == [(4, 3)] * 3
    assert [links[i] for i in (1, 30, 31)] == [(1, 4)] * 3
    assert links[2][1] == 1


def test_scores_mixture_and_packing_of_repeated_rows(spark, untidy):
    rows = [(i, int(i % 2), int(i % 2)) for i in range(1, 25)] + [(None, 1, None), (30, None, None)]
    labels = spark.createDataFrame(rows, "doc_id long, quality int, toxic int")
    n = untidy.count()
    scores = quality.score(untidy, quality.learned(untidy, labels))
    assert scores.count() == n
    kept = quality.drop_low_quality(untidy, labels)
    assert kept.columns == untidy.columns
    assert kept.count() == scores.where(F.col("score") >= quality.THRESHOLD).count()
    assert toxicity.score(untidy, (np.array([0, 5]), np.array([0.5, 1.0]))).where("score BETWEEN 0 AND 1").count() == n
    assert mixing.inclusion(untidy, mixing.topic_of(F.col("text"))).count() == n
    assert mixing.sample_mixture(untidy).where("text IS NULL").count() == untidy.where("text IS NULL").count()
    pieces = packing.pack(untidy, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert pieces.where("start = 0").count() == n


def test_pages_without_values(spark, scratch):
    rows = [(1, None, "<p>One." * 300), (None, None, None), (1, None, "<p>One." * 300), (None, "http://x/", "<p>One." * 300)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    warc.write_archives(pages, f"{scratch}/streams")
    records = warc.read_records(warc.normalise_archives(spark, f"{scratch}/streams", f"{scratch}/records")).collect()
    assert sorted((r.record_type, r.payload_bytes) for r in records) == [("response", 0)] + [("response", 2100)] * 3
    found = main_text.main_texts(pages, main_text.train(pages)).collect()
    assert sorted(r.page_id or 0 for r in found) == [0, 0, 1, 1]


def test_long_unbroken_texts_take_seconds(spark):
    texts = {i: piece * 1_000_000 for i, piece in enumerate((" ", "\n", "a", "|", "a@"), 1)} | {6: "write to me.too+x@host.org now", 7: "no@host"}
    start = time.monotonic()
    found = mixing.inclusion(table(spark, texts), mixing.topic_of(F.col("text"))).collect()
    assert time.monotonic() - start < 60
    assert {r.doc_id for r in found if r.topic == "contact"} == {6}


def test_ordering_tasks_get_equal_shares():
    hashes = np.random.default_rng(2).integers(0, 2**64, (100_000, 31), np.uint64).min(axis=1)
    shares = np.bincount((repeats.ranks(hashes, 31) * 50).astype(int), minlength=50) / 2000
    assert len(shares) == 50 and shares.min() > 0.9 and shares.max() < 1.1
    order = np.argsort(hashes)
    assert (np.diff(repeats.ranks(hashes[order], 31)) >= 0).all()
