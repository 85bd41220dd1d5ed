"""Mixing, quality rules, licence scan and web archives on small invented rows."""

import gzip
import hashlib
import math
import random
import re
import textwrap
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from meterworks.llm import licenses, mixing, quality, warc

SCHEMA = "doc_id long, text string, lang string, source string, size string, copies string"


def frame(spark, rows):
    """Rows of (id, text, lang, source), and columns whose names the operators use themselves."""
    return spark.createDataFrame([(*r, "s", "c") for r in rows], SCHEMA)


def shared_out(sizes, weights, most):
    """Targets by definition: give shares by weight, cap, and share the excess again."""
    names = sorted((n for n in sizes if n is not None)) + [None] * (None in sizes)
    weight = {n: weights[i % len(weights)] for i, n in enumerate(names)}
    target, full, left = {}, set(), sum(sizes.values())
    while True:
        open_ones = [n for n in names if n not in full]
        rest = left - sum(most * sizes[n] for n in full)
        target = {n: most * sizes[n] if n in full else rest * weight[n] / sum(weight[m] for m in open_ones) for n in names}
        above = {n for n in open_ones if target[n] > most * sizes[n]}
        if not above:
            return target
        full |= above


def test_mix_meets_its_targets(spark):
    rng = random.Random(6)
    rows = [(i, "w " * rng.randint(0, 30), "en", rng.choice(["a", "a", "a", "a", "b", "c", None])) for i in range(3000)]
    rows += [(5000 + i, "tiny source", "en", "Z") for i in range(5)] + [(6000, None, "en", "a"), (6001, "w w", "en", "a"), (6001, "w w", "en", "a")]
    found = mixing.mixture(frame(spark, rows)).collect()
    assert len(found) == len(rows)
    sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += len((text or "").split())
    wanted = shared_out(sizes, mixing.WEIGHTS, mixing.REPEATS)
    by_size = {sizes[s]: s for s in sizes}
    taken = Counter()
    for r in found:
        source = by_size[r.source_size]
        assert r.target == pytest.approx(wanted[source]) and r.taken == r.size * r.copies and 0 <= r.copies <= 3
        taken[source] += r.taken
    for source, target in wanted.items():
        assert abs(taken[source] - target) <= 60
    assert 0 <= sum(sizes.values()) - sum(taken.values()) <= 30
    again = mixing.mixture(frame(spark, rows[::-1]).repartition(5)).collect()
    assert sorted(map(str, again)) == sorted(map(str, found))
    mixed = mixing.mixed(frame(spark, rows))
    assert mixed.columns == frame(spark, rows).columns and mixed.count() == sum(r.copies for r in found)


def test_mix_of_nothing(spark):
    assert mixing.mixture(frame(spark, [])).count() == 0
    assert [r.taken for r in mixing.mixture(frame(spark, [(1, "", "en", "a"), (2, None, "en", None)])).collect()] == [0, 0]


def counted(text):
    """Base counts by definition."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    twice = {r for r, n in Counter(runs).items() if n > 1}
    covered = {i + k for i, r in enumerate(runs) if r in twice for k in range(8)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_quality_counts(spark):
    rng = random.Random(7)
    texts = [None, "", "\x1c x\x85y", "a b c d e f g h " * 3, "x\nx\n \n\nx \ny|#", "É" * 30] + [" ".join(rng.choices("ab", k=rng.randint(0, 60))) for _ in range(80)]
    found = quality.with_counts(frame(spark, [(i, t, "en", "s") for i, t in enumerate(texts)])).collect()
    for r in found:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counted(texts[r.id])


def test_exact_binomial_chance():
    for n, k, p in ((10, 3, 0.2), (500, 0, 0.01), (40, 40, 0.5)):
        assert quality.chance_of_at_most(k, n, p) == pytest.approx(sum(math.comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k + 1)))


def test_cutoffs_limit_false_rejections():
    assert quality.cutoff({0: 100}, 0.01, 0.05) is None  # too few to be sure
    assert quality.cutoff({0: 1000}, 0.01, 0.05) == 1
    assert quality.cutoff({0: 990, 40: 10}, 0.01, 0.05) == 41
    rng, wrong = random.Random(8), 0
    for _ in range(200):  # good texts of which 2 % have severity 50: rejecting them is too much
        severe = sum(rng.random() < 0.02 for _ in range(600))
        found = quality.cutoff({0: 600 - severe, 50: severe}, 0.01, 0.05)
        wrong += found is not None and found <= 50
    assert wrong <= 20


def test_quality_verdicts(spark):
    good = "this is one of the good texts and it has more than twenty words of which none are repeated at all so keep number"
    rows = [(i, f"{good} {i}", "en", "s") for i in range(900)] + [(2000, good + " ###" * 40, "en", "s"), (2001, good + " ###" * 40, None, "s"), (2002, "too short", "en", "s"), (2003, None, None, None)]
    labels = spark.createDataFrame([(i, 1) for i in range(800)] + [(5, 1), (None, 1), (2000, 0), (9, None)], "doc_id long, quality int")
    counts = quality.with_counts(frame(spark, rows))
    found = {r.id: r for r in quality.judged(counts, quality.cutoffs(quality.good_texts(counts, labels))).collect()}
    assert len(found) == len(rows) and all(found[i].kept for i in range(900))
    assert not found[2000].kept and not found[2002].kept and found[2002].base_failed
    assert found[2001].base_failed or found[2001].kept  # no labels in its stratum: base rules only
    assert quality.judged(counts, quality.cutoffs(quality.good_texts(counts, labels.limit(0)))).where("kept").count() >= 900


def test_license_scan(spark):
    texts = ["Released under the MIT License.", "MIT\nlicense and the mit  LICENSE; GNU General Public License!", None, "", "smit license", "Licensed under CC BY-NC 4.0.",
             "Licensed under CC BY 4.0.", "the License, Version 2.0, Apache: licensed under\nother", "x " * 5000 + "mit license"]
    found = {r.doc_id: r for r in licenses.scan(frame(spark, [(i, t, "en", "s") for i, t in enumerate(texts)])).collect()}
    values = lambda i: (found[i].n_words, found[i].n_base, found[i].first_word, found[i].last_word, found[i].base_labels, found[i].labels)
    assert values(0) == (5, 1, 3, 3, "mit", "mit")
    assert values(1) == (10, 3, 0, 7, "gpl,mit", "gpl,mit")
    assert values(2) == values(3) == (0, 0, None, None, "", "")
    assert values(4) == (2, 0, None, None, "", "")
    assert found[5].labels == "cc-by-nc" and found[5].base_labels == "" and found[6].labels == "cc-by"
    assert found[7].labels == "apache" and found[7].score == 1.0
    assert values(8)[1:3] == (1, 5000)


def test_wrapped_license_notices():
    known = licenses.Templates(licenses.TEMPLATES, {}, licenses.CONTAINED)
    for label, notice in licenses.TEMPLATES:
        for width in (20, 40, 72):
            for sign in ("", "# ", " * ", "dnl "):
                wrapped = "\n".join(sign + x for x in textwrap.wrap(f"Copyright of some people. {notice} and so on.", width))
                if sign != "dnl " or width == 72:
                    assert label in known.scan("Some text before.\n" + wrapped)[5].split(",")
    scattered = "\n".join(f"{word} {'other ' * 9}" for word in licenses.TEMPLATES[4][1].split())
    assert known.scan(scattered)[5] == ""


def test_template_search_equals_trying_all():
    rng = random.Random(9)
    words = [f"w{i}" for i in range(12)]
    templates = tuple((f"t{k}", " ".join(rng.sample(words, rng.randint(3, 9)))) for k in range(8))
    frequency = {w.encode(): rng.randint(0, 50) for w in words}
    for contained in (0.5, 0.8, 1.0):
        known = licenses.Templates(templates, frequency, contained)
        for _ in range(300):
            line = rng.choices(words + ["other"], k=rng.randint(0, 12))
            expected = {(label, len(set(line) & set(t.split())) / len(t.split())) for label, t in templates if len(set(line) & set(t.split())) >= contained * len(t.split()) - 1e-9}
            assert set(known.matches([w.encode() for w in line])) == expected


def test_archives_round_trip(spark, tmp_path):
    big, odd = "<p>page</p>" * 200, "é\r\n\r\nWARC/1.1\r\n" + "z" * 2000
    pages = [(1, "http://a/x?y=1 2", big), (2, "http://b/", big), (3, None, big), (4, "u\r\nX: 1", "small"), (5, "u", "small"), (6, "u", None), (7, "u", odd), (None, "u", odd)]
    rows = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, payload string")
    archives = warc.write(warc.with_revisits(rows.coalesce(1)), str(tmp_path / "warc"))
    for size in (1 << 24, 50):  # whole archives, and ranges shorter than a record
        found = {r.record_id: r for r in warc.read(archives, size).collect()}
        assert len(found) == len(pages)
        assert {r.record_id for r in found.values() if r.record_type == "revisit"} == {"urn:page:1", "urn:page:2", "urn:page:"}
    found = {r.page_id: r for r in warc.archived(spark, rows).collect()}
    assert {i: r.refers_to for i, r in found.items() if r.refers_to} == {1: 3, 2: 3, None: 7}
    for i, url, html in pages:
        data = (html or "").encode()
        assert (found[i].payload_bytes, found[i].payload_digest, found[i].target_uri) == (len(data), hashlib.sha1(data).hexdigest(), url)
        assert found[i].payload == (None if found[i].refers_to else data)
    whole = b"".join(gzip.decompress(p.read_bytes()) for p in Path(tmp_path / "warc").glob("*.gz"))
    assert whole.count(b"WARC-Record-ID") == len(pages)  # any gzip tool can read them
    assert warc.archived(spark, rows.limit(0)).count() == 0
