"""Personal data: strict spans against plain patterns, the model on held-out regions, odd rows.

All names, addresses and numbers here are made up for the tests."""

import hashlib
import random
import re
from itertools import product

import numpy as np
import pytest
from meterworks.llm import jobs
from meterworks.llm import personal_data as P

PATTERNS = (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([\x20-]?[0-9])+",
            r"\+[0-9][\x20().0-9-]+[0-9]")


def plain_spans(text):
    def holds(kind, found):
        digits = re.sub("[^0-9]", "", found)
        return [True, kind == 1 and all(int(x) <= 255 for x in found.split(".")), 13 <= len(digits) <= 19 and P.passes_luhn(digits),
                9 <= len(digits) <= 15][kind]

    return [(kind, *m.span()) for kind, pattern in enumerate(PATTERNS) for m in re.finditer(pattern, text) if holds(kind, m.group())]


def test_strict_spans_equal_plain_patterns():
    rng = random.Random(1)
    for _ in range(30_000):
        text = "".join(rng.choice("ab0123 .-+@(é\n") for _ in range(rng.randrange(40)))
        assert P.strict_spans(text) == plain_spans(text), text


def test_luhn():
    assert P.passes_luhn("4111111111111111") and not P.passes_luhn("4111111111111112")


def _texts(n, seed):
    rng = random.Random(seed)
    part = lambda digits: str(rng.randrange(10 ** (digits - 1), 10 ** digits))
    for _ in range(n):
        card = part(15)
        card += next(d for d in "0123456789" if P.passes_luhn(card + d))
        yield " ".join(["some words", f"u{part(2)}@mail{part(1)}.example.com", "and then", ".".join(str(rng.randrange(256)) for _ in range(4)),
                        "or else", card, "more of it", f"+1 ({part(3)}) {part(3)}-{part(4)}", "at the end, version 2.0 or so."])


@pytest.fixture(scope="module")
def model():
    rng = random.Random(0)
    found = [e for text in _texts(60, 1) for e in P.examples(text, rng)]
    return P.train(found)


def test_model_finds_held_out_spans(model):
    rng = random.Random(4)
    held_out = [e for text in _texts(40, 9) for e in P.examples(text, rng)]
    right = sum(sorted(got) == sorted(e[3]) for got, e in zip(model.decode(P.Lattice([e[:3] for e in held_out])), held_out))
    assert len(held_out) > 200 and right >= 0.97 * len(held_out)


def test_model_adds_other_forms_and_keeps_strict_ones(model):
    text = "jane (at) mail.example.com or joe@mail.example.com, released 2026-10-01 at 10:30"
    strict, spans = P.all_spans(text, model)
    assert [text[a:b] for _, a, b in spans] == ["jane (at) mail.example.com", "joe@mail.example.com"] and len(strict) == 1


def test_best_cut_equals_trying_all():
    rng = np.random.default_rng(0)
    model = P.Model(rng.normal(size=(P.FEATURES, len(P.KINDS))), rng.normal(size=(len(P.KINDS) + 1,) * 2))
    text = "a 12 b@3.4"
    lattice = P.Lattice([(text, 0, len(text))])
    scores, n = lattice.scores(model.weights)[0], len(lattice.tokens[0])

    def ways(at, before):
        if at == n:
            yield 0.0, []
        for size, kind in product(range(1, n - at + 1), range(len(P.KINDS) + 1)):
            own = scores[at + size, size - 1, kind] + (model.follows[before, kind] if before is not None else 0)
            if np.isfinite(own):
                for rest, spans in ways(at + size, kind):
                    tokens = lattice.tokens[0]
                    yield own + rest, ([(kind, tokens[at][0], tokens[at + size - 1][1])] if kind < len(P.KINDS) else []) + spans

    assert model.decode(lattice)[0] == max(ways(0, None), key=lambda w: w[0])[1]


def test_gradient_is_that_of_the_likelihood():
    texts = ["call 12 a@b.c", "x 7"]
    lattice = P.Lattice([(t, 0, len(t)) for t in texts])
    rng = np.random.default_rng(1)
    model = P.Model(rng.normal(size=(P.FEATURES, 4)), rng.normal(size=(5, 5)))
    total = lambda m: sum(-(m.gradient(lattice, np.zeros((len(lattice.features), 4)), np.zeros((5, 5)))[i] * d).sum() for i, d in ((0, step[0]), (1, step[1])))

    def log_partition(m):
        last = None
        scores = lattice.scores(m.weights)
        reached = {j: v for j, v in ((j, P._log_sum(ways, 1)) for j, _, ways in m._entries(scores, P._log_sum))}
        last = [P._log_sum(reached[size][r:r + 1], 1)[0] for r, size in enumerate(lattice.sizes)]
        return sum(last)

    step = rng.normal(size=(P.FEATURES, 4)), rng.normal(size=(5, 5))
    moved = lambda e: P.Model(model.weights + e * step[0], model.follows + e * step[1])
    assert np.isclose((log_partition(moved(1e-5)) - log_partition(moved(-1e-5))) / 2e-5, total(model), rtol=1e-5)


def test_job_counts_kinds(spark, tmp_path):
    rows = [(1, "joe@mail.example.com or 10.1.2.3 or 10.1.2.4"), (2, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = {r.doc_id: r for r in jobs.find_personal_data(spark, str(tmp_path)).collect()}
    assert found[1][1:5] == (1, 2, 0, 0) and found[1].spans == "email:0:20,ip:24:32,ip:36:44" and found[2].spans == ""
    assert found[1].base_sha256 == hashlib.sha256(found[1].spans.encode()).hexdigest()


def test_odd_rows(spark):
    rows = [(1, "mail joe@mail.example.com"), (1, "mail joe@mail.example.com"), (None, "10.1.2.3"), (2, None), (3, ""), (4, "9" * 200_000), (5, "a" * 200_000 + "@")]
    found = P.find(spark.createDataFrame(rows, "id long, text string"), "id").collect()
    spans = sorted((r.id or 0, [tuple(s) for s in r.strict]) for r in found)
    assert spans == [(0, [("ip", 0, 8)]), (1, [("email", 5, 25)]), (1, [("email", 5, 25)]), (2, []), (3, []), (4, []), (5, [])]
    assert all(set(r.strict) <= set(r.spans) for r in found)
    assert P.find(spark.createDataFrame([], "id long, text string"), "id").count() == 0
