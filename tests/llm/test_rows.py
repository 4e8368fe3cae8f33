"""The text operators on small made-up rows, odd ones included, against plain Python."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from factorlab.llm import (exact_dedup, html_text, jaccard, labelled_urls, leaks, lm_scores, pii, quality, queries,
                           segmentation, sharding, urls)
from factorlab.llm import words as W
from factorlab.session import new_output_dir

WORDS = "red green blue stone river cloud north south light water paper glass field house seven early".split()
LONG = " ".join(WORDS[(i * i + i // 7) % 16] for i in range(3000))
# Made up for the tests: nulls, blanks, repeated rows and keys, a long text, and columns named like results.
ROWS = [
    (1, "one  two\nthree", "a", 1), (2, "one two three", None, 1), (2, "one two three", None, 1), (3, None, "b", None),
    (4, "", "b", 2), (5, LONG, "c", 3), (6, LONG + " end", "c", 3), (None, "one two three", "d", 4), (None, None, None, None),
    (7, "write to ann.b@mail.example.com or 10.0.0.1", "x", 5), (8, "card 4111 1111 1111 1111 5500005555555559", "x", 5),
]
SCHEMA = "doc_id long, text string, kept string, shard int"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def normal(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


@pytest.mark.parametrize("heavy", [100, 1])
def test_exact_copies(docs, empty, monkeypatch, heavy):
    monkeypatch.setattr(exact_dedup, "HEAVY_ROWS", heavy)
    rows = exact_dedup.mark_copies(docs).collect()
    sizes = Counter(normal(r[1]) for r in ROWS)
    first = {}
    for i, text, *_ in ROWS:
        first[normal(text)] = min((x for x in (i, first.get(normal(text))) if x is not None), default=None)
    for r in rows:
        text = normal(r["record"]["text"])
        assert (r["keep_id"], r["group_size"]) == (first[text], sizes[text])
        assert r["text_sha256"] == hashlib.sha256(text.encode()).hexdigest()
    assert Counter(normal(r["record"]["text"]) for r in rows if r["kept"]) == Counter(dict.fromkeys(sizes, 1))
    assert exact_dedup.mark_copies(empty).count() == 0


def test_shards(spark, docs, empty):
    out = sharding.write_shards(docs, new_output_dir(spark, "t"), 4, bucket_bytes=200)
    rows = out.collect()
    assert Counter(map(str, ROWS)) == Counter(str(tuple(r["record"])) for r in rows)
    sizes = Counter(r["shard"] for r in rows)
    assert max(sizes.values()) - min(sizes.values()) <= 1
    for s, n in sizes.items():
        assert sorted(r["slot"] for r in rows if r["shard"] == s) == list(range(n))
    assert sharding.write_shards(empty, new_output_dir(spark, "t"), 4).count() == 0


def groups_by_force(rows, size, percent):
    sets = []
    for _, text, *_ in rows:
        words = (text or "").split()
        sets.append({tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    root = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                root = [root[j] if r == root[i] else r for r in root]
    ids = {r: min((rows[i][0] for i in range(len(rows)) if root[i] == r and rows[i][0] is not None), default=None) for r in root}
    return Counter((rows[i][0], len(sets[i]), ids[root[i]]) for i in range(len(rows)))


@pytest.mark.parametrize("size, percent, most_bytes", [(3, 90, 1 << 25), (5, 80, 2_000)])
def test_near_copies(spark, docs, empty, size, percent, most_bytes):
    base = [WORDS[(i * 7 + i // 5) % 16] + str(i) for i in range(90)]
    changed = [base[:k] + ["new" + str(k)] + base[k + 1:] for k in range(0, 90, 4)]
    rows = ROWS + [(100 + i, " ".join(w), None, None) for i, w in enumerate([base, *changed, base[:80], base[:70]])]
    found = jaccard.link_groups(spark.createDataFrame(rows, SCHEMA), size, percent, most_bytes=most_bytes).collect()
    assert Counter((r["record"]["doc_id"], r["n_shingles"], r["component_id"]) for r in found) == groups_by_force(rows, size, percent)
    assert jaccard.link_groups(empty, size, percent).count() == 0


def test_large_families_of_unrelated_texts_are_split(spark):
    # Made up for the test: texts without a common word, and a changed copy of every tenth.
    texts = [" ".join(f"w{i}x{j}" for j in range(40)) for i in range(60)]
    texts += [t + " end" for t in texts[::10]]
    members = spark.createDataFrame([("f", i, t) for i, t in enumerate(texts)], "family string, node long, text string")
    families = {}
    for r in jaccard.split_families(members, 3, 90, 2_000).collect():
        families.setdefault(r["family"], set()).add(r["node"])
    assert all(any({10 * i, 60 + i} <= f for f in families.values()) for i in range(6))
    assert max(map(len, families.values())) <= jaccard.PIVOTS


def test_personal_data(docs, empty):
    found = {r["record"]["doc_id"]: r for r in pii.find(docs, pii.fit(docs)).collect()}
    assert [tuple(s) for s in found[7]["base"]] == [("email", 9, 31), ("ip", 35, 43)]
    assert found[8]["base"] == [] and found[3]["spans"] == [] and found[5]["spans"] == []
    assert pii.find(empty, pii.fit(empty)).count() == 0
    text = F.coalesce(F.col("record.text"), F.lit(""))
    clean = pii.find(docs, pii.SpanModel()).where("record.doc_id = 7").select(pii.redact(text, F.col("spans"))).first()[0]
    assert clean == "write to [email] or [ip]"


def test_personal_data_model_learns_from_every_text(spark):
    # Made-up numbers and addresses: very many of one kind and a few of another.
    cards = spark.range(9000).selectExpr("concat('card ', cast(4000000000000000 + id * 7919 as string)) as text")
    emails = spark.range(8).selectExpr("concat('write to user', id, '@example.org') as text")
    assert set(pii.fit(cards.unionByName(emails)).thresholds) == {"card", "email"}


def test_latent_space_covers_every_text(spark):
    # Twenty made-up texts with words of their own among thousands of texts of very frequent words.
    own = [" ".join(f"w{i}x{j}" for j in range(8)) for i in range(20)]
    frequent = spark.range(9000).selectExpr("concat_ws(' ', array_repeat(concat('many', id % 50), 20)) as text")
    space = leaks.fit(frequent.unionByName(spark.createDataFrame([(t,) for t in own], "text string")))
    for _, _, term, _ in leaks.terms(pa.array(own)):
        placed = np.linalg.norm(space.directions[term], axis=1)
        assert (space.weight[term] > 0).all() and (placed > 1e-3).all()


def test_quality_holds_out(spark, docs, empty):
    rows = [(i, " ".join((w.upper() + "!!") if i % 3 == 0 else w + str(i) for w in WORDS[i % 9:]), None, None) for i in range(240)]
    table = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(160)] + [(None, 1), (3, None)], "doc_id long, quality int")
    model = quality.fit(table, labels)
    held = quality.score(table, model).where("record.doc_id >= 160").collect()
    assert all((r["score"] >= 0.5) == (r["record"]["doc_id"] % 3 > 0) for r in held)
    assert all(0 <= r["score"] <= 1 for r in quality.score(docs, model).collect())
    assert quality.score(empty, quality.fit(empty, labels.limit(0))).count() == 0


def test_quality_learns_from_every_labelled_text(spark):
    # Each text has one word that no other has.
    rows = [(i, f"{'good' if i % 2 else 'bad'} text own{i}", None, None) for i in range(400)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(400)], "doc_id long, quality int")
    model = quality.fit(spark.createDataFrame(rows, SCHEMA), labels, part=50)
    own, _ = quality.indicators(*W.utf8(pa.array([f"own{i}" for i in range(400)])))
    # A quarter of each part sets the scale of its model.
    assert np.count_nonzero(model.weights[np.unique(own)]) > 250


def test_texts_without_a_label_are_dropped_where_they_are_read(spark):
    texts = spark.range(-5000, 5000).selectExpr("id", "concat('text ', id) as text").unionByName(
        spark.createDataFrame([(None, "no id"), (21, "again")], "id long, text string"))
    for step in (7, 100_000):
        known = spark.range(-4900, 5000, step).selectExpr("id", "1 as label")
        likely = quality.likely_labelled(texts, known, known.count())
        assert likely.join(known, "id").count() == texts.join(known, "id").count()
        assert likely.join(known, "id", "left_anti").count() < 500
        # Only the labels' identifiers are shuffled, never a text.
        shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", likely._jdf.queryExecution().explainString(
            spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")))
        assert shuffled and not any("text#" in columns for columns in shuffled)


def test_common_shingles_are_counted_in_all_texts(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "COUNTED", 100)
    passages = [" ".join(f"p{k}w{j}" for j in range(3)) for k in range(20)]
    texts = [f"{passages[i // 50]} a{i} b{i} c{i}" for i in range(1000)]
    table = spark.createDataFrame([(t,) for t in texts + ["only copies here"] * 50], "text string").repartition(1).sortWithinPartitions("text")
    keys = lambda rows: jaccard.shingle_sets(*W.utf8(pa.array(rows)), 3) & np.uint64((1 << jaccard.SHINGLE_BITS) - 1)
    assert set(jaccard.common_shingles(table, 3)) == set(keys(passages))


def test_leaks(spark, docs, empty):
    item = "which brown fox jumps quickly over seven lazy dogs near the old stone bridge at night"
    other = item.replace("quickly", "slowly").replace("old", "new")
    rows = [(20 + i, f"{' '.join(WORDS)} {i} {t} {' '.join(WORDS[::-1])}", None, None) for i, t in enumerate([item.upper(), other, "nothing"])]
    bench = spark.createDataFrame([(5, item), (6, None), (7, "")], "item_id long, text string")
    table = docs.union(spark.createDataFrame(rows, SCHEMA))
    space = leaks.fit(table)
    space.weight[:] = 1  # too few words here for frequencies to mean anything
    found = {r["record"]["doc_id"]: [x["item_id"] for x in r["leaks"]] for r in leaks.find(table, bench, space).collect()}
    assert {k for k, v in found.items() if v} == {20, 21} and found[20] == [5]
    assert leaks.find(empty, bench, leaks.fit(empty)).count() == 0
    assert leaks.in_order([1, 2, 3, 4], [9, 1, 3, 2, 4]) == 3


def test_leaks_of_a_part(spark, docs):
    item = [f"word{i}" for i in range(59)]
    # Made up for the test: a quote of half the item, and the same words with every tenth one changed.
    quote = item[13:42]
    changed = ["x" if i % 10 == 5 else w for i, w in enumerate(quote)]
    rows = [(20 + i, " ".join([*WORDS, *words, *WORDS]), None, None) for i, words in enumerate([quote, changed])]
    table = docs.union(spark.createDataFrame(rows, SCHEMA))
    space = leaks.fit(table)
    space.weight[:] = 1  # too few words here for frequencies to mean anything
    bench = spark.createDataFrame([(5, " ".join(item))], "item_id long, text string")
    found = {r["record"]["doc_id"]: [x["item_id"] for x in r["leaks"]] for r in leaks.find(table, bench, space).collect()}
    assert {k: v for k, v in found.items() if v} == {20: [5]}


def test_leaks_with_replaced_words(spark):
    import random
    # Made up for the test: texts of a large vocabulary with frequent and rare words.
    draw = random.Random(5)
    vocabulary = [f"w{i}" for i in range(20_000)]
    weights = [1 / (i + 3) for i in range(20_000)]
    text = lambda n: draw.choices(vocabulary, weights, k=n)
    items = [text(draw.randint(15, 60)) for _ in range(100)]
    changed = [[w if draw.random() > 0.2 else text(1)[0] for w in item] for item in items]
    rows = [(i, " ".join([*text(80), *words, *text(80)])) for i, words in enumerate(changed + [text(40) for _ in range(900)])]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    bench = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")
    found = {(r["record"]["doc_id"], x["item_id"]) for r in leaks.find(table, bench, leaks.fit(table)).collect() for x in r["leaks"]}
    assert all(doc == item for doc, item in found) and len(found) >= 90


def test_language_model_scores(docs, empty, monkeypatch):
    import math
    monkeypatch.setattr(lm_scores, "COMMON", 12)
    rows = lm_scores.score(docs, docs, ["doc_id", "text"]).collect()
    tokens = Counter(w for _, t, *_ in ROWS for w in [*(t or "").lower().split(), None])
    n, v = sum(tokens.values()), len(tokens)
    for r in rows:
        own = [*(r["record"]["text"] or "").lower().split(), None]
        assert r["n_tokens"] == r["n_known"] == len(own) and r["train_tokens"] == n
        assert r["base_score"] == pytest.approx(sum(math.log10((tokens[w] + 0.5) / (n + 0.5 * (v + 1))) for w in own))
        assert r["score"] < 0
    assert lm_scores.score(empty, empty, ["doc_id"]).count() == 0
    assert lm_scores.score(docs, empty, ["doc_id"]).where("n_known = 0").count() == len(ROWS)


def test_language_model_learns_from_every_text(spark, monkeypatch):
    monkeypatch.setattr(lm_scores, "SAMPLE", 0)
    # Made up for the test: each word is always followed by the same one.
    rows = [(i, " ".join(WORDS[(i + j) % 16] for j in range(60)), None, None) for i in range(6000)]
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    sums = lm_scores.score(table, table, ["doc_id"]).agg(F.sum("score"), F.sum("base_score"), F.sum("n_tokens")).first()
    assert sums[0] / sums[2] > sums[1] / sums[2] + 0.5


def test_segmentations(docs, empty):
    pieces = {300 + i: p.encode() for i, p in enumerate([" ", *"abcdefghijklmnopqrstuvwxyz", " on", "on", "ne", " t", "wo", "th"])}
    vocabulary = segmentation.Vocabulary.of(pieces, __import__("numpy").arange(256, dtype="int32"))
    encoded = segmentation.encode(docs, vocabulary, k=3)
    rows = encoded.select("record", F.explode("segmentations").alias("s")).select("record", "s.*")
    for r in segmentation.decode(rows, vocabulary).collect():
        assert r["decoded"] == r["record"]["text"]
    for r in encoded.collect():
        found = r["segmentations"]
        text = r["record"]["text"] or ""
        ways = 3 if "two" in text or "north" in text else min(1, len(text))
        assert len({tuple(s["pieces"]) for s in found}) == len(found) >= ways
        assert [s["value"] for s in found] == sorted((s["value"] for s in found), reverse=True)
    assert segmentation.encode(empty, vocabulary).count() == 0


def test_segmentations_restore_their_documents(spark, docs, monkeypatch, tmp_path):
    vocabulary = segmentation.Vocabulary.of({300: b" ", 301: b"two"}, __import__("numpy").arange(256, dtype="int32"))
    monkeypatch.setattr(queries, "vocabulary", lambda: vocabulary)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    rows = queries.sampled_segmentations(spark, str(tmp_path)).collect()
    assert len(rows) >= len(ROWS) and all(r["restored"] for r in rows)


def test_pages(spark):
    page = "<html><body><nav>Menu</nav><div class='ad'>Buy</div><article><h1>T{0}</h1><p>Body <b>o</b>f &amp; {0}<p>more {0} text" \
           " that is long</article><div id=comments>nice</div><footer>end</footer></body></html>"
    rows = [(i, f"http://a.example/{i}", page.format(i)) for i in range(4)] + [(9, None, None), (10, "x", ""), (11, "http://b.example", "<p>a<br>b")]
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r["record"]["page_id"]: r["main_text"] for r in html_text.extract(table).collect()}
    assert found == {**{i: f"T{i} Body of & {i} more {i} text that is long" for i in range(4)}, 9: "", 10: "", 11: "a b"}
    assert html_text.extract(table.limit(0)).count() == 0


def test_pages_keep_every_part_of_an_article(spark):
    # Made up for the test: most of the text is in one element, or in the first of two.
    lead = "<article><h1>Title {0}</h1><div class=lead>Lead {0}</div><div class=body>" + "long text {0} " * 20 + "</div></article>"
    halves = "<main><section id=a>" + "first {0} " * 13 + "</section><section id=b>" + "second {0} " * 6 + "</section></main>"
    rows = [(i, f"http://{h}.example/{i}", p.format(i)) for i in range(6) for h, p in (("a", lead), ("b", halves))]
    for r in html_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect():
        i, long = r["record"]["page_id"], "//a." in r["record"]["url"]
        whole = f"Title {i} Lead {i} " + f"long text {i} " * 20 if long else f"first {i} " * 13 + f"second {i} " * 6
        assert r["main_text"] == whole.strip()


def test_pages_drop_what_a_host_repeats(spark):
    page = "<article><p>Text {0}</p><div class=x7>Call us <b>now</b></div><p>{1}</p></article>"
    # Made up for the test: six pages, one of them stored often, and a host with too few pages to show a template.
    rows = [(i, f"http://a.example/{i}", page.format(i, "Same" if i < 3 else "Other")) for i in [*range(6), *[0] * 30]]
    rows += [(i, f"http://b.example/{i}", page.format(i, "")) for i in (10, 11)]
    found = {r["record"]["page_id"]: r["main_text"] for r in
             html_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {**{i: f"Text {i} {'Same' if i < 3 else 'Other'}" for i in range(6)},
                     10: "Text 10 Call us now", 11: "Text 11 Call us now"}


def main_texts(spark, pages):
    rows = [(i, "http://a.example/", p, "x") for i, p in enumerate(pages)]
    found = html_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string, host string"))
    return [r["main_text"] for r in found.orderBy("record.page_id").collect()]


def test_pages_keep_an_article_that_stands_on_many_pages(spark):
    # Made up for the test: one article whose counter changes, below a menu without a telling name.
    page = "<div class=x7><a href=/>Home</a> <a href=/b>About</a></div><h1><a href=/c>Rain</a></h1><p>It rained all day.</p><p>Viewed {} times</p>"
    assert main_texts(spark, [page.format(i) for i in range(5)]) == [f"Rain It rained all day. Viewed {i} times" for i in range(5)]


def test_pages_keep_sentences_that_repeat_at_different_places(spark):
    # Made up for the test: each page has the same sentence somewhere in the middle, and the same notice at its end.
    def page(i):
        body = [f"Paragraph {i} {j} of a long text" for j in range(5 + i)]
        return [*body[:1 + i % 4], "So it goes.", *body[1 + i % 4:]]
    pages = ["<p>" + "<p>".join([*page(i), "Call us now"]) for i in range(8)]
    assert main_texts(spark, pages) == [" ".join(page(i)) for i in range(8)]


def test_pages_keep_articles_in_wrappers_with_odd_names(spark):
    long = "word " * 200_000
    pages = ["<div class='content has-sidebar'><p>One</p><div class=sidebar>Menu</div></div>",
             "<form id=whole><main><p>Two</p></main><input></form>", f"<p>{long}</p>"]
    assert main_texts(spark, pages) == ["One", "Two", long.strip()]


def test_urls(spark):
    rows = [("http://WWW.Example.com/en/1?x", "www.example.com/en/"), ("http://b.example.com/en/", "example.com/en/"),
            ("http://a.com", None), ("http://a.com/x", "com/"), ("no url", None), (None, None), ("http://xcom/", None)]
    rules = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow"}
    labelled = spark.createDataFrame([(f"http://{n}{i}.org/", int(n == "spam")) for i in range(20) for n in ("spam", "news")], "url string, blocked int")
    table = spark.createDataFrame([(u, "host") for u, _ in rows] + [("http://spam99.org/", ""), ("http://news99.org/", "")], "url string, host string")
    found = {r["record"]["url"]: r for r in urls.judge(table, urls.fit(labelled), rules).collect()}
    assert all(found[u]["rule"] == rule for u, rule in rows)
    assert (found["http://spam99.org/"]["verdict"], found["http://news99.org/"]["verdict"]) == ("block", "allow")
    assert urls.judge(table.limit(0), urls.fit(labelled.limit(0)), rules).count() == 0


def test_urls_of_unknown_sites(spark):
    wanted = """https://www.bbc.co.uk/news/science-environment https://github.com/apache/spark https://www.nhs.uk/conditions/asthma/
        https://fr.wiktionary.org/wiki/maison https://www.sueddeutsche.de/kultur/theater https://www.cambridge.org/core/journals
        https://www.lego.com/en-us/themes https://www.aljazeera.com/news/2022/3/1/floods https://www.berkeley.edu/research
        https://www.bonappetit.com/recipe/roast-chicken https://www.space.com/saturn-rings https://www.nobelprize.org/prizes/physics/
        https://www.tate.org.uk/art/artists https://www.sncf.com/fr/itineraire https://golang.org/doc/effective_go
        https://www.audubon.org/field-guide/bird/osprey https://www.irs.gov/forms-instructions https://www.ted.com/talks
        https://vimeo.com/channels/documentaries https://www.heise.de/ratgeber/""".split()
    # Made up for the test.
    unwanted = """http://grand-casino-spins.net/bonus http://viagra-online-pharmacy.org/buy http://xxx-tube-girls.net/porn
        http://instant-payday-cash.org/loans http://replica-watches-shop.net/rolex http://crack-serial-download.org/keygen
        http://account-verify-login.net/secure http://adserver-click.net/track http://cheap-backlinks-seo.org/buy
        http://sexy-webcams.net/live http://win-free-iphone.org/claim http://poker-slots-bonus.org/play
        http://weightloss-pills-buy.net/trial http://crypto-profit-doubler.org/invest http://torrent-free-movies.net/watch
        http://buy-instagram-likes.net/cheap http://bestbetting-odds.org/football http://cheap-meds-rx.net/order
        http://adult-hookup-dating.org/tonight http://lottery-winner-prize.net/claim""".split()
    known = {u.split("/")[2] for u in labelled_urls.WANTED + labelled_urls.UNWANTED}
    assert known.isdisjoint(u.split("/")[2] for u in wanted + unwanted)
    table = spark.createDataFrame([(u, v) for v, us in (("allow", wanted), ("block", unwanted)) for u in us], "url string, right string")
    found = urls.judge(table, urls.fit(queries.labelled_urls(spark)), {}).collect()
    for verdict in ("allow", "block"):
        assert sum(r["verdict"] == verdict == r["record"]["right"] for r in found) >= 0.8 * 20


def test_long_and_repeated_urls(spark):
    long = "http://a.org/" + "x/" * 100_000
    table = spark.createDataFrame([(long,), (long,), ("http://a.org/",), ("http://a.org/",)], "url string")
    rows = urls.judge(table, urls.fit(queries.labelled_urls(spark)), {}).collect()
    assert len(rows) == 4 and len({(r["path"], r["score"]) for r in rows}) == 2
