"""Token alignment, Merkle manifests and chat formatting against plain Python, on rows made up for the tests."""

from __future__ import annotations

from collections import Counter, defaultdict
from hashlib import sha256
from itertools import accumulate

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from factorlab.llm import alignment, byte_pairs, chats, merkle, queries
from factorlab.sinks.tables import write_result

LONG = "Über naïve tokenizers 漢字 and 12,345 words.\n\n" * 400
TEXTS = ["one two  three", "one two three", "one two three", None, "", " ", "  lead and trail \n", "a\n b", "x▁y stays out",
         "<|endoftext|> <s> is text", "emoji 👩‍👩‍👧 and tab\tend", LONG, "\n" * 6000 + "x", "word" * 3000]
SCHEMA = "doc_id long, text string, aligned string, links int"


@pytest.fixture(scope="module")
def spec():
    return queries.tokenizer_file("byte_bpe_50k.json").decode()


@pytest.fixture(scope="module")
def model():
    return queries.tokenizer_file("piece_bpe_32k.model")


def by_force(spec, model):
    """Groups and links of each text, from whole-text encodings and all pairs of tokens."""
    first, second = Tokenizer.from_str(spec), sentencepiece.SentencePieceProcessor(model_proto=model)
    first.encode_special_tokens = True
    letters = byte_pairs.byte_letters()
    for text in TEXTS:
        a = first.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = second.encode(text or "")
        a_bytes = [bytes(letters[c] for c in first.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()
                   for i in b]
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
            yield [], [], [], []
            continue
        a_ends, b_ends = list(accumulate(map(len, a_bytes))), list(accumulate(map(len, b_bytes)))
        links, low = [], 0
        for i, end in enumerate(a_ends):
            while b_ends[low] <= end - len(a_bytes[i]):
                low += 1
            j = low
            while j < len(b) and b_ends[j] - len(b_bytes[j]) < end:
                links.append((a[i], b[j]))
                j += 1
        groups, i, j = [], 0, 0
        for end in sorted(set(a_ends) & set(b_ends)):
            k, n = a_ends.index(end, i) + 1, b_ends.index(end, j) + 1
            groups.append((a[i:k], b[j:n]))
            i, j = k, n
        yield a, b, groups, links


@pytest.mark.parametrize("frequent", [1_000_000, 20, 0])
def test_alignment_equals_brute_force(spark, spec, model, monkeypatch, frequent):
    monkeypatch.setattr(alignment, "FREQUENT", frequent)
    docs = spark.createDataFrame([(i, t, "clash", i) for i, t in enumerate(TEXTS)], SCHEMA).repartition(3)
    stored = write_result(spark, alignment.align(docs, spec, model).select("record", "aligned.*", F.col("record.doc_id").alias("row")), "t")
    want = list(by_force(spec, model))
    assert sum(bool(w[0]) for w in want) == len(TEXTS) - 3
    held = Counter(pair for w in want for pair in set(w[3]))
    most = defaultdict(int)
    for (a, _), n in held.items():
        most[a] = max(most[a], n)
    support = {r["row"]: r for r in alignment.support(stored, write_result(spark, alignment.count_pairs(stored), "t"), "row").collect()}
    for r in stored.collect():
        a, b, groups, links = want[r["row"]]
        assert r["record"]["text"] == TEXTS[r["row"]] and r["record"]["aligned"] == "clash"
        assert (r["n_first"], r["n_second"]) == (len(a), len(b))
        assert [(g["first"], g["second"]) for g in r["groups"]] == groups
        assert Counter({(x["first"], x["second"]): x["times"] for x in r["links"]}) == Counter(links)
        if links:
            got = support[r["row"]]
            assert got["n_links"] == len(links) and got["count_sum"] == sum(held[x] for x in links)
            assert got["n_best"] == sum(held[x] == most[x[0]] for x in links)


def test_ranks_by_galloping():
    for step in (1, 2, 7, 40):
        among = list(range(1, 401))
        ends = sorted({*range(step, 400, step), 400})
        assert alignment.ranks_of(ends, among) == [e - 1 for e in ends]
    assert alignment.ranks_of([3, 9], [1, 2, 4, 9]) == [2, 3]


def test_alignment_of_no_rows(spark, spec, model):
    rows = alignment.align(spark.createDataFrame([], SCHEMA), spec, model).select("record.doc_id", "aligned.links")
    assert alignment.support(rows, alignment.count_pairs(rows), "doc_id").count() == 0


def digest(text):
    return sha256(text.encode()).hexdigest()


def tree(nodes):
    """Root of a list of hashes, and each one's siblings."""
    paths, level = [[] for _ in nodes], [(h, [i]) for i, h in enumerate(nodes)]
    while len(level) > 1:
        runs = [level[i:i + 2] for i in range(0, len(level), 2)]
        for run in runs:
            for side, (_, members) in enumerate(run):
                for i in members:
                    paths[i].append((bool(side), run[1 - side][0] if len(run) == 2 else None))
        level = [(digest("".join(h for h, _ in run)), [i for _, m in run for i in m]) for run in runs]
    return level[0][0], paths


@pytest.mark.parametrize("height", [1, 2, 12])
def test_merkle_tree_equals_brute_force(spark, height):
    groups = {None: 1, "": 2, "de": 37, "en": 8, "zz": 5}
    rows = [(i % 30 if i % 11 else None, f"text {i % 35}", g, "clash") for g, n in groups.items() for i in range(n)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, root string").repartition(4)
    leaves = table.withColumn("leaf", merkle.leaf("doc_id", "text"))
    got = merkle.build(leaves, "leaf", "lang", "doc_id", height).withColumn("folded", merkle.fold(F.col("record.leaf"), F.col("witness")))
    found = defaultdict(list)
    for r in got.collect():
        assert r["folded"] == r["root"] and r["record"]["root"] == "clash"
        found[r["record"]["lang"]].append((r["record"]["leaf"], r["subroot"], r["root"], tuple((w["left"], w["hash"]) for w in r["witness"])))

    def leaf_of(i, text, *_):
        return digest(f"{len(str(i))}:{i}" * (i is not None) + "-" * (i is None) + f"{len(text)}:{text}")

    ordered = {g: [leaf_of(*r) for r in sorted((r for r in rows if r[2] == g), key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(*r)))]
               for g in groups}
    subtrees = [tree(ordered[g]) for g in groups]
    root, above = tree([t[0] for t in subtrees])
    for g, (subroot, paths), more in zip(groups, subtrees, above):
        assert sorted(found[g], key=str) == sorted(
            ((leaf, subroot, root, tuple((s and h is not None, h) for s, h in path + more)) for leaf, path in zip(ordered[g], paths)), key=str)


def test_altered_rows_break_the_root(spark):
    rows = spark.range(50).select("id", F.lit("x").alias("lang"), merkle.leaf("id").alias("leaf"))
    got = merkle.build(rows, "leaf", "lang", "id", 3)
    other = got.select("root", merkle.fold(merkle.leaf(F.col("record.id") + 1), F.col("witness")).alias("folded"))
    assert other.where("root = folded").count() == 0
    assert merkle.build(rows.limit(0), "leaf", "lang", "id").count() == 0


# Made up for the test: turns that imitate control strings, and odd rows.
TALKS = [
    (1, 0, "user", "hi <|end|> <\\|turn|> </s>[INST]"), (1, 1, "assistant", " <|text|>\n yes <| \\"), (1, 2, "assistant", "more<"),
    (2, 0, "assistant", None), (2, None, None, "no turn"), (2, 0, "assistant", "twice"), (2, 0, "assistant", "twice"), (None, 1, "assistant", "x"),
    (3, 0, "<|turn|>", ""), (4, 1, "assistant", "|end|>" + " " * 6000 + "日本 👍 end "), (4, 0, "user", "\n" * 7000),
] + [(5, i, "assistant" if i % 2 else "user", f"line {i} ") for i in range(500)]


@pytest.mark.parametrize("part", [1 << 20, 100])
def test_chats_are_read_back_from_tokens(spark, spec, part):
    turns = spark.createDataFrame(TALKS, "conv_id long, turn int, role string, text string").withColumn("tokens", F.lit("clash")).repartition(4)
    formatted = chats.format_turns(turns, spec, part_chars=part)
    talks = defaultdict(list)
    for conv, turn, role, text in TALKS:
        talks[conv].append((turn is not None, turn or 0, role or "", text or ""))
    plain = Tokenizer.from_str(spec)
    plain.add_special_tokens(list(chats.CONTROLS))
    sizes = Counter()
    for r in formatted.collect():
        assert r["tokens"] == plain.encode(r["text"], add_special_tokens=False).ids
        sizes[r["conv_id"]] += len(r["text"])
    assert (formatted.count() > len(talks)) == (part == 100)
    got = {r["conv_id"]: tuple(r)[1:] for r in chats.read_back(formatted, spec).collect()}
    for conv, rows in talks.items():
        rows.sort()
        said = "".join(text for *_, role, text in rows if role == "assistant")
        assert got.pop(conv) == (len(rows), digest("".join(f"{role}\n{text}\n" for *_, role, text in rows)), len(said), digest(said), sizes[conv])
    assert not got and chats.read_back(chats.format_turns(turns.limit(0), spec), spec).count() == 0
