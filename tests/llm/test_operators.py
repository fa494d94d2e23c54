"""Each operator against a direct computation, on small rows built here, odd ones included."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tallyloom.operators.components import component_roots
from tallyloom.llm import pseudo_likelihood
from tallyloom.llm.fingerprints import fingerprint, index_positions, near_duplicates, near_links
from tallyloom.llm.hash_shards import shard_documents
from tallyloom.llm.identifiers import find_identifiers
from tallyloom.llm.mixing import BLOCK_WORDS, mix_sources, mixed_documents, permuted, source_targets, taken_words
from tallyloom.llm.page_text import extract_text
from tallyloom.llm.passages import find_passages, search_index, store_index
from tallyloom.llm.preferences import preference_examples
from tallyloom.llm.pseudo_likelihood import likelihood_scores
from tallyloom.llm.quality import quality_scores
from tallyloom.llm.sums import summed
from tallyloom.llm.vector_search import nearest


@pytest.fixture(scope="module")
def docs(spark):
    """Builds documents with a column more than needed, named like a private one."""
    def build(rows):
        return spark.createDataFrame([(i, t, s, 7) for i, t, s in rows],
                                     "doc_id long, text string, source string, hash int").repartition(3)

    return build


def prose(seed, words, vocabulary=400):
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(vocabulary)}" for _ in range(words))


ODD = [(90, None, None), (91, "", "a"), (92, " \n\t ", "a"), (93, "x" * 50_000, "b"), (94, "same text", "a"),
       (94, "same text", "a"), (None, "no id", "b")]


# near duplicates

def test_fingerprint_is_the_majority_of_shingle_hashes():
    text = "One two  THREE four\nfive Ärger six"
    words = "one two three four five Ärger six".split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]).encode(), 42) for i in range(4)]
    expected = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > 4)
    assert fingerprint(text, 4) & (1 << 64) - 1 == expected
    assert fingerprint("two words", 4) & (1 << 64) - 1 == xxhash.xxh64_intdigest(b"two words", 42)
    assert fingerprint(None, 4) == fingerprint(" \t", 4) == 0


@pytest.mark.parametrize("distance", range(7))
def test_index_meets_every_near_pair(distance):
    sets = index_positions(distance)
    assert all(any(set(s) <= set(c) for s in sets) for c in combinations(range(8), 8 - distance))


@pytest.mark.parametrize("block", [2, 50])
def test_near_links_connect_exactly_the_near_fingerprints(spark, block):
    draw = random.Random(1)
    prints = [draw.getrandbits(64) for _ in range(40)]
    for _ in range(160):  # chains of small changes, so that one index entry is much used
        bits = draw.sample(range(64), draw.randrange(1, 7))
        prints.append(draw.choice(prints[:60]) ^ sum(1 << b for b in bits))
    prints = sorted(set(prints))
    points = spark.createDataFrame([(i, p - (p >> 63 << 64)) for i, p in enumerate(prints)], "node long, print long")
    roots = dict(component_roots(near_links(points, 4, block)).collect())
    label = list(range(len(prints)))
    for _ in label:
        for i, j in combinations(range(len(prints)), 2):
            if (prints[i] ^ prints[j]).bit_count() <= 4:
                label[i] = label[j] = min(label[i], label[j])
    assert [roots.get(i, i) for i in range(len(prints))] == label


def test_near_duplicates_on_odd_rows(docs):
    text = prose(1, 400)
    rows = [(5, text, "a"), (3, text, "a"), (8, text + " end", "b"), (9, prose(2, 400), "b"), *ODD]
    found = [tuple(r) for r in near_duplicates(docs(rows), 4, 4).collect()]
    group = {i: c for i, _, c in found}
    assert len(found) == len(rows)
    assert group[3] == group[5] == 3 and group[9] == 9
    assert group[90] == group[91] == group[92] == 90
    assert near_duplicates(docs([]), 4, 4).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(500, 501), (7, 7), (None, 3)], "a long, b long")
    roots = dict(component_roots(links).collect())
    assert roots == {**{i: 0 for i in range(1, 201)}, 501: 500}


# source mixing

def test_targets_stop_at_twice_a_source(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), ("c", 1000), (None, 50), ("d", 0)], "source string, size long")
    rows = source_targets(sizes, (3, 1, 2), 1.5).orderBy("source_no").collect()
    assert [r.source for r in rows] == ["a", "b", "c", "d", None]
    weights, caps, total = [3, 1, 2, 3, 1], [20, 200, 2000, 0, 100], 1160 * 1.5
    target, full = [0.0] * 5, set()
    while True:  # share out, fix what is above its cap, share the rest again
        left = total - sum(caps[i] for i in full)
        target = [caps[i] if i in full else left * weights[i] / sum(w for j, w in enumerate(weights) if j not in full)
                  for i in range(5)]
        above = {i for i in range(5) if i not in full and target[i] > caps[i]}
        if not above:
            break
        full |= above
    assert [r.target for r in rows] == pytest.approx(target)


def test_mix_comes_near_its_targets_and_reruns_agree(docs):
    rows = [(i, prose(i, 20 + i % 90), "abc"[i % 3]) for i in range(300)] + ODD
    table = docs(rows)
    layout, taken = mix_sources(table)
    result = taken_words(layout, taken)
    got = result.collect()
    assert len(got) == len(rows)
    assert all(0 <= r.taken <= 2 * r.size for r in got)
    for source in "abc":
        of = [r for r in got if r.source == source]
        assert abs(sum(r.taken for r in of) - of[0].target) <= 2 * BLOCK_WORDS
    again = taken_words(*mix_sources(table.repartition(5)))
    key = lambda r: (str(r.doc_id), r.size, r.taken)
    assert sorted(map(key, again.collect())) == sorted(map(key, got))
    mixed = mixed_documents(table, layout, taken)
    assert mixed.columns == table.columns
    texts = {(i, s): (t or "").split() for i, t, s in rows}
    count = 0
    for r in mixed.collect():
        words = r.text.split()
        rest = iter(texts[r.doc_id, r.source])
        assert words and all(w in rest for w in words)  # in the document's own order
        count += len(words)
    assert count == sum(r.taken for r in got)


def broadcast_keys(df):
    """The join keys of every broadcast in the plan that ``df`` ran with."""
    df.collect()
    return re.findall(r"BroadcastHashJoin \[([^\]]*)\]", df._jdf.queryExecution().executedPlan().toString())


def test_blocks_of_a_mix_are_never_broadcast(docs):
    layout, taken = mix_sources(docs([(i, prose(i, 200), "ab"[i % 2]) for i in range(60)]))
    assert not [k for k in broadcast_keys(taken) if "block#" in k]
    assert not [k for k in broadcast_keys(taken_words(layout, taken)) if "begin#" in k]


def test_documents_of_a_mix_are_never_broadcast(docs):
    table = docs([(i, prose(i, 200), "ab"[i % 2]) for i in range(60)])
    mixed = mixed_documents(table, *mix_sources(table))
    assert not [k for k in broadcast_keys(mixed) if "begin#" in k or "_row#" in k]


def test_mix_without_words_is_empty(docs):
    layout, taken = mix_sources(docs([(1, None, "a")]))
    assert [r.taken for r in taken_words(layout, taken).collect()] == [0]
    layout, taken = mix_sources(docs([]))
    assert taken_words(layout, taken).count() == 0


def test_blocks_are_permuted_without_a_pattern(spark):
    for size in (1, 2, 7, 1000, 1024):
        at = [r[0] for r in spark.range(size).select(permuted(F.col("id"), F.lit(size), F.lit(3))).collect()]
        assert sorted(at) == list(range(size))
        if size >= 1000:
            steps = {(b - a) % size for a, b in zip(at, at[1:])}
            assert len(steps) > size / 2  # a fixed stride has one, independent places about 63 %


# benchmark passages

@pytest.mark.parametrize("block_bytes", [1 << 20, 40])
def test_passages_match_a_direct_search(spark, docs, block_bytes):
    items = [(1, prose(50, 30, 12)), (2, "short Item"), (3, prose(50, 12, 12)), (4, None), (5, "..."), (None, "no id")]
    rows = [(i, prose(i, 200, 12), "a") for i in range(6)]
    rows += [(10, "so " + items[0][1].upper() + " it is", "a"), (11, "a short, item! and short item", "a"), *ODD]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = find_passages(docs(rows), benchmark, 10, block_bytes=block_bytes).collect()
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())
    assert len(got) == len(rows)
    for r in got:
        own, places, found = words(r.text), set(), set()
        for item, text in items:
            asked = words(text)
            for at in range(max(1, len(asked) - 9) if asked and item else 0):
                window = asked[at:at + 10]
                for start in range(len(own) - len(window) + 1):
                    if own[start:start + len(window)] == window:
                        places.update(range(start, start + len(window)))
                        found.add(item)
        assert (r.marks.words, r.marks.places, r.marks.items) == (len(own), sorted(places), sorted(found))


def test_near_passages_may_differ_in_some_words(spark, docs):
    item = "one two three four five six seven eight nine ten"
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    rows = [(1, item.replace("four", "other").replace("nine", "words"), "a"), (2, "one two three", "a")]
    marks = {r.doc_id: r.marks for r in find_passages(docs(rows), benchmark, 10, near=2).collect()}
    assert marks[1].near_items == [1] and marks[1].items == [] and marks[2].near_items == []


def test_near_passages_are_found_whichever_words_differ(spark, docs):
    item = "one two three four five six seven eight nine ten".split()
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    changed = [{a, b} for a in range(10) for b in range(a, 10)]
    rows = [(i, " ".join("other" if k in c else w for k, w in enumerate(item)), "a") for i, c in enumerate(changed)]
    rows += [(100 + i, w, "a") for i, w in enumerate(item)]  # every word occurs somewhere
    marks = {r.doc_id: r.marks for r in find_passages(docs(rows), benchmark, 10, near=2).collect()}
    assert all(marks[i].near_items == [1] and marks[i].items == [] for i in range(len(changed)))
    assert all(marks[100 + i].near_items == [] for i in range(10))


def test_near_passages_do_not_run_from_one_text_into_the_next(spark):
    item = "one two three four five six seven eight nine ten".split()
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    rows = spark.createDataFrame([(1, " ".join(item[:5])), (2, " ".join(item[6:]))], "doc_id long, text string").coalesce(1)
    assert all(r.marks.near_items == [] for r in find_passages(rows, benchmark, 10, near=2).collect())


def test_a_stored_index_answers_several_benchmarks(spark, tmp_path):
    texts = spark.createDataFrame([(b"a", "One two. One"), (b"b", "two one"), (b"c", None), (b"d", "")], "key binary, text string")
    index = store_index(texts, str(tmp_path / "index"))
    assert {bytes(r.term) for r in index.collect()} == {b"", b"one", b"two"}
    for phrase, holders in (("one two", {b"a"}), ("two one", {b"a", b"b"}), ("three", set())):
        found = search_index(index, spark.createDataFrame([(1, phrase)], "item_id long, text string"), 10, 0).collect()
        assert {bytes(r.key): r.words for r in found} == {b"a": 3, b"b": 2, b"c": 0, b"d": 0}
        assert {bytes(r.key) for r in found if r["items"]} == holders


# quality

def test_quality_is_learnt_from_usable_labels_only(spark, docs):
    rows = [(i, prose(i, 80) if i % 2 else " ".join([f"w{i}"] * 60), "a") for i in range(200)] + ODD
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)] + [(None, 1), (3, None)], "doc_id long, quality int")
    usable = F.col("doc_id") < 100
    got = {r.doc_id: r.score for r in quality_scores(docs(rows), labels, usable).collect()}
    assert all((got[i] >= 0.5) == bool(i % 2) for i in range(100, 200))
    assert all(0 <= s <= 1 for s in got.values())
    turned = labels.withColumn("quality", F.when(usable, F.col("quality")).otherwise(1 - F.col("quality")))
    assert {r.doc_id: r.score for r in quality_scores(docs(rows), turned, usable).collect()} == pytest.approx(got)
    assert {r.score for r in quality_scores(docs(rows), labels.limit(0)).collect()} == {0.5}


# shards

def test_shards_keep_their_limit(docs):
    rows = [(i, "x" * (i * 37 % 400), "a") for i in range(500)] + ODD[:4]
    got = shard_documents(docs(rows), 3000).collect()
    assert len(got) == len(rows)
    shards = {}
    for r in got:
        shards.setdefault(r.shard, []).append(len(r.text or ""))
    for r in got:
        assert r.shard_bytes == sum(shards[r.shard])
        assert r.shard_bytes <= 3000 or len(shards[r.shard]) == 1
    names = sorted(shards)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:]))
    for name in names:  # a split was needed: both halves together exceed the limit
        parent = sum(sum(v) for k, v in shards.items() if k.startswith(name[:-1]))
        assert parent > 3000
    assert {r.shard for r in shard_documents(docs(ODD), 1 << 20).collect()} == {""}
    assert shard_documents(docs([]), 10).count() == 0


def test_repeated_rows_share_a_shard(docs):
    got = shard_documents(docs([(1, "x" * 100, "a")] * 30 + [(2, "y", "a")]), 500).collect()
    assert len({r.shard for r in got if r.doc_id == 1}) == 1 and len({r.shard for r in got}) == 2


# identifiers; all of them are made up for the test

def test_formats_and_learnt_contexts(docs):
    texts = ["mail Jo.x+1@mail.example.org, or 10.0.0.255 not 10.0.0.256",
             "card 4111 1111 1111 1111 not 4111 1111 1111 1112; é +1 (555) 010-9999 a@b@c.de"]
    seeds = [f"please call me: +1 555 010 {i}000" for i in range(1, 9)]
    rows = [(i, t, "a") for i, t in enumerate([*texts, *seeds, "please call me: 555-0199.", "room: 555-0100"])] + ODD
    got = {r.id: r for r in find_identifiers(docs(rows)).collect()}
    values = lambda i, of="base": [(s.kind, s.value) for s in getattr(got[i], of)]
    assert values(0) == [("email", "Jo.x+1@mail.example.org"), ("ip", "10.0.0.255")]
    assert values(1) == [("email", "b@c.de"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")]
    assert all(texts[1][s.start:s.end] == s.value for s in got[1].base)
    assert values(10) == [] and values(10, "spans") == [("phone", "555-0199")]
    assert values(11, "spans") == [] and all(values(i, "spans") == [] for i in (90, 91, 92, 93))


def test_long_runs_take_linear_time(docs):
    rows = [(1, "a" * 300_000, ""), (2, "1" * 300_000, ""), (3, "1." * 150_000, ""), (4, "a." * 150_000 + "@", "")]
    assert all(r.base is not None for r in find_identifiers(docs(rows)).collect())


# page text

PAGE = ("<html><head><title>t</title><script>var a='</p>';</script></head><body><nav><a href=/>Menu</a></nav>"
        "<div class='ad'>Buy</div><div class=story><h1>Head &amp; line</h1><p>First <b>part\n one<br><p>Second"
        "<aside>More</aside></div>{more}<footer>End</footer></body></html>")


def test_pages_are_read_where_their_host_has_its_text(spark):
    advert = f"<div class='x1'><p>{'Offer ' * 80}</p></div>"
    rows = [(i, "http://Host.example/p", PAGE.format(more=advert if i == 0 else "")) for i in range(4)]
    rows += [(10, None, None), (11, "bad", ""), (12, "http://other.example", "<p>Only &lt;this"), (13, "x", "<nav>n")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in extract_text(pages).collect()}
    assert {got[i] for i in range(4)} == {"Head & line\n\nFirst part one\n\nSecond"}
    assert (got[10], got[11], got[12], got[13]) == ("", "", "Only <this", "")


@pytest.mark.parametrize("page", [
    "<article><h1>Head</h1><div class=content><p>{a}</div></article>",
    "<article><h1>Head</h1><div class=one><p>{a}</div><div class=two><p>{b}</div></article>",
    "<div class='layout with-sidebar'><div class=sidebar>Other</div><article><h1>Head</h1><p>{a}</article></div>",
    "<div class='elementor-widget-container widget'><h1>Head</h1><p>{a}</div><div class=widget>Other</div>"])
def test_nested_layouts_keep_the_whole_article(spark, page):
    a, b = ("first " * 170).strip(), ("second " * 130).strip()
    html = f"<body><nav>Menu</nav>{page.format(a=a, b=b)}<footer>End</footer></body>"
    pages = spark.createDataFrame([(1, "http://host.example/p", html)], "page_id long, url string, html string")
    assert extract_text(pages).first().text.split("\n\n") == ["Head", a, *[b] * ("{b}" in page)]


@pytest.mark.parametrize("page", [
    "<p class=lead>Lead here.</p><div class=content><h1>Head</h1><p>{a}</p></div><section><p>Closing.</p></section>",
    "<div><p>Lead here.</p><div class=x><h1>Head</h1><p class=share-price>{a}</p></div>"
    "<p class=social-policy>Closing.</p></div><div class=share-buttons>Share it.</div>",
    "<main><p>Lead here.</p><h1>Head</h1><p>{a}</p><p>Closing.</p></main><div id=comments><p>{a} {a} {a}</p></div>"])
def test_short_parts_of_an_article_stay(spark, page):
    a = ("word " * 400).strip() + "."
    html = f"<body><nav>Menu</nav>{page.format(a=a)}<div class=ad>Buy this.</div><footer>End</footer></body>"
    pages = spark.createDataFrame([("http://host.example/p", html, "kept")], "url string, html string, _path string")
    row = extract_text(pages).first()
    assert sorted(row.text.split("\n\n")) == sorted(["Lead here.", "Head", a, "Closing."])
    assert row._path == "kept"


def test_hosts_too_many_to_send_are_joined_alike(spark, monkeypatch):
    pages = spark.createDataFrame(
        [(i, f"http://h{i % 3}.example/{i}", PAGE.format(more="")) for i in range(12)] + [(12, None, None)],
        "page_id long, url string, html string")
    sent = sorted(extract_text(pages).collect())
    monkeypatch.setattr("tallyloom.llm.page_text.SENT_BYTES", 0)
    assert sorted(extract_text(pages).collect()) == sent


# preference examples; the turns are made up for the test

def test_shared_turns_become_the_prompt(spark):
    turns = lambda *rows: spark.createDataFrame(list(rows), "conv_id long, turn long, role string, text string")
    start = [(1, 0, "user", "Hi <|end|>"), (1, 0, "user", "Hi <|end|>"), (1, 1, "assistant", "Yes?"), (1, 2, "user", "Why")]
    got = preference_examples(turns(*start, (1, 3, "assistant", "Because"), (2, 0, "user", None), (None, 0, "user", "x")),
                              turns(*start, (1, 3, "assistant", "No"), (2, 0, "user", None), (3, 0, "user", "alone")))
    rows = {r.id: r for r in got.collect()}
    assert set(rows) == {1, 2} and rows[1].shared_turns == 3 and rows[2].chosen == rows[2].rejected == ""
    assert rows[1].prompt.count("<|end|>") == 3
    learnt = [rows[1].chosen[s.start:s.end] for s in rows[1].chosen_mask]
    assert learnt == ["Because<|end|>"] and "No<|end|>" in rows[1].rejected


# likelihood

def test_ordered_text_is_likelier_than_shuffled(docs):
    chain = [f"w{i}" for i in range(40)]
    rows = [(i, " ".join(chain[(i + k) % 40] for k in range(300)), "a") for i in range(150)]
    draw = random.Random(3)
    rows += [(1000 + i, " ".join(draw.sample(rows[i][1].split(), 300)), "a") for i in range(10)] + ODD
    got = {r.doc_id: r.likelihood for r in likelihood_scores(docs(rows)).collect()}
    ordered = np.mean([got[i].log_likelihood for i in range(10)])
    assert ordered > np.mean([got[1000 + i].log_likelihood for i in range(10)]) + 100
    assert (got[90].words, got[90].log_likelihood) == (0, 0) and got[92].words == 0
    assert likelihood_scores(docs([])).count() == 0


def test_every_word_is_learnt_once(docs, monkeypatch):
    sums = []
    monkeypatch.setattr(pseudo_likelihood, "summed", lambda *of: sums.append(summed(*of)) or sums[-1])
    pseudo_likelihood.train(docs([(i, prose(i, 50 + i), "a") for i in range(30)]).select("text"))
    assert sum(s[-1] for s in sums[1:]) == sums[0].sum() == sum(50 + i for i in range(30))


def test_scores_do_not_depend_on_partitions(docs, monkeypatch):
    monkeypatch.setattr(pseudo_likelihood, "BYTES_PER_WEIGHT", 1)  # several parts although the texts are few
    rows = [(i, prose(i % 90, 200 + i % 90), "a") for i in range(120)]  # some texts twice
    one, six = ({r.doc_id: r.likelihood.log_likelihood for r in likelihood_scores(docs(rows).repartition(n)).collect()}
                for n in (1, 6))
    assert all(abs(one[i] - six[i]) < 1e-4 * abs(one[i]) for i in one)
    assert one[0] == pytest.approx(one[90])


def test_probabilities_of_all_classes_add_up_to_one():
    model = pseudo_likelihood.start_model(np.arange(1 << 16) % 97)
    classes, around = np.arange(model.side**2), np.tile(np.array([[3, 5, 7, 9]]), (model.side**2, 1))
    logs = pseudo_likelihood.predict(model.weights, model.side, classes, around)
    assert np.exp(logs).sum() == pytest.approx(1, abs=1e-4)


def test_gradient_equals_finite_differences():
    side, draw = 4, np.random.default_rng(1)
    weights = draw.normal(0, 0.5, sum(np.prod(s) for s in pseudo_likelihood.shapes(side)))
    words, around, amounts = draw.integers(0, 16, 30), draw.integers(0, 16, (30, 4)), draw.random(30)
    loss = lambda w: -(pseudo_likelihood.predict(w, side, words, around).astype(float) * amounts).sum()
    change = np.zeros_like(weights)
    pseudo_likelihood.predict(weights, side, words, around, change, amounts)
    for at in range(0, len(weights), 7):
        step = np.zeros_like(weights)
        step[at] = 1e-2
        assert (loss(weights + step) - loss(weights - step)) / 2e-2 == pytest.approx(change[at], abs=2e-3)


# vectors

def test_nearest_equals_a_full_comparison(spark):
    draw = np.random.default_rng(5)
    vectors = [(i, [float(x) for x in draw.normal(size=8) * (10 if i % 9 == 0 else 1)]) for i in range(300)]
    vectors += [(300, vectors[3][1]), (301, None), (302, [1.0, None]), (303, [float("nan")]), (304, [float("inf")]),
                (305, [2.0]), (306, []), (3, vectors[3][1])]
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<float>")
    got = nearest(table.where("vec_id % 10 = 0"), table, 5).orderBy("query_id", "rank").collect()
    whole = {i: np.floor(256 * np.pad(np.float32(v).astype(float), (0, 8 - len(v)))).astype(int)
             for i, v in vectors if i not in (301, 302, 303, 304)}
    expected = []
    for q in sorted(i for i in whole if i % 10 == 0):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        expected += [(q, n + 1, i, -s) for n, (s, i) in enumerate(best)]
    assert [tuple(r) for r in got] == expected
