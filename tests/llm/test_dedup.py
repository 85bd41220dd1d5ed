"""Duplicate finders against brute force on small invented texts."""

import random
import re

import xxhash
from pyspark.sql import functions as F

from meterworks.llm import components, exact_dedup, line_chunks, sentence_spans, simhash

SCHEMA = "doc_id long, text string, kept string, row string, place string"


def frame(spark, texts):
    """Rows with an id each, and columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "k", "r", "p") for i, t in texts], SCHEMA)


def groups(nodes, linked):
    """Smallest member reachable from each node, by brute force."""
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(label[a], label[b])
            if label[a] != low or label[b] != low:
                label[a] = label[b] = low
                changed = True
    return label


def test_components(spark):
    random.seed(1)
    edges = [(random.randint(0, 300), random.randint(0, 300)) for _ in range(200)] + [(i, i + 1) for i in range(1000, 1060)] + [(5, 5)]
    found = components.components(spark.createDataFrame(edges, "a long, b long"))
    nodes = {n for a, b in edges if a != b for n in (a, b)}
    assert {r.node: r.component for r in found.collect()} == groups(nodes, edges)
    assert components.components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_fingerprint_by_definition():
    for text in ("", " \t", "One", "one two", "A b c", "The cat sat on the mat the cat sat É ß"):
        words = [w for w in re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c < "\x80" else c for c in text))]
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
        expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash.fingerprint_of(text) % (1 << 64) == expected


def test_links_equal_all_pairs(spark):
    rng = random.Random(2)
    points = [rng.getrandbits(64) for _ in range(60)]
    for _ in range(500):
        near = rng.choice(points)
        for _ in range(rng.randint(1, 5)):
            near ^= 1 << rng.randrange(64)
        points.append(near)
    signed = list({p - (1 << 64) if p >> 63 else p for p in points} | {0, 7, -1})
    pairs = [(a, b) for a in signed for b in signed if a < b and ((a ^ b) % (1 << 64)).bit_count() <= 3]
    expected = groups(signed, pairs)
    frame = spark.createDataFrame([(p,) for p in signed], "f long")
    for block in (4096, 7):  # also with lists that are dealt out as pairs of blocks
        links = [(r.a, r.b) for r in simhash.linked(frame, 3, block).collect()]
        assert all(expected[a] == expected[b] for a, b in links)
        assert groups(signed, links) == expected


def test_near_duplicates_of_odd_rows(spark):
    body = " ".join(f"w{i}" for i in range(400))
    texts = [(4, body), (2, body.upper()), (9, body + " end"), (7, None), (5, ""), (None, body), (11, "other text here"), (11, "other text here")]
    found = simhash.near_duplicates(frame(spark, texts)).collect()
    assert len(found) == len(texts)
    assert {(r.doc_id, r.component_id) for r in found} >= {(4, 2), (2, 2), (7, 5), (5, 5), (None, 2), (11, 11)}
    assert {r.fingerprint for r in found if r.doc_id in (5, 7)} == {"0" * 16}
    kept = simhash.drop_near_duplicates(frame(spark, texts))
    assert kept.columns == SCHEMA.replace(" long", "").replace(" string", "").split(", ")
    assert {r.doc_id for r in kept.collect()} == {2, 5, 11}
    assert simhash.near_duplicates(frame(spark, [])).count() == 0


def test_exact_duplicates_by_brute_force(spark):
    random.seed(4)
    texts = [(i, random.choice(["a b", "a  b", "a\n\tb", "ab", "", None, " ", "x" * 50_000, "É", "a b"])) for i in range(200)] + [(None, "ab"), (3, "twice"), (3, "twice")]
    normal = lambda t: re.sub(r"[\x20\x09-\x0D]+", " ", t or "")
    for digest in (exact_dedup.sha256, lambda t: F.length(t).cast("string")):  # a digest that clashes
        found = exact_dedup.exact_duplicates(frame(spark, texts), digest=digest).collect()
        assert len(found) == len(texts)
        expected = {}
        for i, t in texts:
            expected.setdefault(normal(t), []).append(i)
        wanted = sorted((str(i), min(x for x in expected[normal(t)] if x is not None), len(expected[normal(t)])) for i, t in texts)
        assert sorted((str(r.doc_id), r.keep_id, r.group_size) for r in found) == wanted
        assert sum(r.kept for r in found) == len(expected)
    kept = exact_dedup.drop_exact_duplicates(frame(spark, texts))
    assert sorted(normal(r.text) for r in kept.collect()) == sorted(expected) and len(kept.columns) == 5


PASSAGE = "The old mill by the river has been closed for many years now. Nobody knows who owns it. Children say that lights move behind its windows at night. Their parents laugh about it. Still, no one goes there after dark, and the path is slowly growing over with nettles."


def test_repeated_passages_stay_once(spark):
    own = lambda i: " ".join(f"Text {i} has sentence number {k} of its own kind." for k in range(5))
    texts = [(i, f"{own(i)}\n{PASSAGE}\n{own(i + 50)}") for i in range(1, 6)] + [(10, own(10)), (11, ""), (12, None), (None, PASSAGE), (13, PASSAGE + " " + PASSAGE)]
    found = {r.row.doc_id: r for r in sentence_spans.drop_repeated_passages(frame(spark, texts)).collect()}
    assert len(found) == len(texts)
    assert PASSAGE in found[1].text and found[1].n_removed == 0 and found[1].repeats_of is None
    for i in range(2, 6):
        assert found[i].text == f"{own(i)}\n{own(i + 50)}" and found[i].repeats_of == [1]
    assert found[10].text == own(10) and found[11].text == found[12].text == ""
    assert found[None].text == "" and found[13].text.strip() == ""


def test_sentences_join_to_the_text():
    for text in ("", "a", "One. Two!  Three?\n\n Four", "word " * 100, "\n \n", PASSAGE):
        assert "".join(sentence_spans.sentences(text)) == text
    assert len(sentence_spans.sentences("word " * 100)) == 7


def test_long_passages_are_found_at_any_offset():
    rng = random.Random(10)
    spaced = lambda n: " ".join(f"w{rng.randrange(10**6)}" for _ in range(n)) + " "
    unspaced = lambda n: "".join(chr(rng.randrange(0x4E00, 0x9FFF)) for _ in range(n))
    hashes = lambda text: set(zip(*(x.tolist() for x in sentence_spans.runs(text)[1:3])))
    for invented in (spaced, unspaced):
        for _ in range(300):
            passage = invented(54)
            one, other = (invented(rng.randint(17, 40)) + passage + invented(rng.randint(17, 40)) for _ in range(2))
            assert hashes(one) & hashes(other)
            assert "".join(sentence_spans.sentences(one)) == one


def without_repeated_lines(texts):
    """Texts by id, without all lines of each two lines with words that came before."""
    seen, stay = set(), {}
    for i, text in texts:
        lines = (text or "").split("\n")
        full = [k for k, x in enumerate(lines) if x.strip()]
        gone = set()
        for a, b in zip(full, full[1:]):
            chunk = tuple(lines[a:b + 1])
            gone.update(range(a, b + 1) if chunk in seen else ())
            seen.add(chunk)
        stay[i] = "\n".join(x for k, x in enumerate(lines) if k not in gone)
    return stay


def test_repeated_line_chunks_by_brute_force(spark):
    rng = random.Random(5)
    menus = {n: [f"menu {n} entry {i}" for i in range(n)] for n in (2, 3, 4, 5, 6, 12)}
    menus[3].insert(1, "")
    texts = []
    for i in range(60):
        n = list(menus)[i % 6]
        texts.append((i, "\n".join([f"own {i} {k}" for k in range(rng.randint(0, 4))] + menus[n] + [f"end {i} {k}" for k in range(rng.randint(0, 4))])))
    texts += [(100, ""), (101, None), (102, "\n\n\n"), (103, "\n\n\n"), (104, "one line"), (105, "x\nx\nx\ny")]
    found = {r.row.doc_id: r for r in line_chunks.drop_repeated_chunks(frame(spark, texts)).collect()}
    assert {i: r.text for i, r in found.items()} == without_repeated_lines(texts)
    assert all("menu" not in found[i].text and found[i].n_removed == (1, 2, 3, 4, 5, 11)[i % 6] for i in range(6, 60))


def test_line_chunks_end_at_lines_chosen_by_content(spark):
    lines = [f"line {i}" for i in range(40)]
    texts = ["\n".join(lines), "\n".join(["another start", *lines])]
    first, second = ({(c.start, c.end, bytes(c.digest)) for c in r[0]} for r in frame(spark, enumerate(texts)).orderBy("doc_id").select(line_chunks.chunks(F.col("text"))).collect())
    assert {(a + 1, b + 1, d) for a, b, d in first} == {c for c in second if c[0]}
    assert {(i, i + 1) for i in range(39)} < {(a, b) for a, b, _ in first}


def test_chunks_with_equal_digests_but_other_bytes_stay(spark, monkeypatch):
    texts = [(1, "menu a\nmenu b"), (2, "menu a\nmenu b"), (3, "other\ntext")]
    monkeypatch.setattr(line_chunks, "_digest", lambda chunk: F.encode(F.length(chunk).cast("string"), "utf-8"))
    stay = lambda rows: {r.row.doc_id: r.text for r in line_chunks.drop_repeated_chunks(frame(spark, rows)).collect()}
    assert stay(texts) == {1: texts[0][1], 2: "", 3: texts[2][1]}
    texts.append((4, "menu c\nmenu d"))
    assert stay(texts) == dict(texts)


def test_texts_that_share_an_id_keep_one_copy(spark):
    for remove, shared in ((sentence_spans.drop_repeated_passages, PASSAGE), (line_chunks.drop_repeated_chunks, "\n".join(f"menu entry {i}" for i in range(12)))):
        for i in (None, 7, -7):
            texts = [(i, f"{shared}\nThis is the end of text {k}.") for k in range(4)]
            found = remove(frame(spark, texts)).collect()
            assert sum(shared[20:60] in r.text for r in found) == 1
            assert all(r.repeats_of in (None, [i] if i else []) for r in found if "repeats_of" in r)
