"""Labels of licence statements, and places of phrases against a plain search."""

import random
import re

import pytest
from meterworks.llm import licenses

KNOWN = licenses.Templates(licenses.TEMPLATES, {}, licenses.CONTAINED)


@pytest.mark.parametrize("text,labels", [
    ("This work is licensed under a Creative Commons Attribution 4.0 International License.", "cc-by"),
    ("This work is licensed under a Creative Commons\nAttribution-NonCommercial-NoDerivatives 4.0\nInternational License", "cc-by-nc-nd"),
    ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License", "cc-by-sa"),
    ("This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License", "cc-by-nc-sa"),
    ("Licensed under CC BY 4.0", "cc-by"), ("Licensed under CC BY-NC 4.0.", "cc-by-nc"), ("Licensed under CC BY-NC-ND 4.0", "cc-by-nc-nd"),
    ("Licensed under CC BY-SA 3.0", "cc-by-sa"), ("Licensed under CC BY 4.0. sa mere", "cc-by"),
    ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "mpl"),
    ("you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation", "gpl,lgpl"),
    ("Attribution of these works to one author is disputed.", ""), ("", "")])
def test_labels(text, labels):
    assert KNOWN.scan(text)[5] == labels


def test_phrases_equal_a_plain_search():
    rng = random.Random(3)
    words = ["mit", "License", "APACHE", "general", "public", "licenses", "été", "a1"]
    for _ in range(3000):
        text = "".join(rng.choice(words) + rng.choice((" ", "\n", ", ", "-", "_")) for _ in range(rng.randrange(25)))
        found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        places = sorted((i, label) for phrase, label in licenses.PHRASES.items() for i in range(len(found)) if found[i:i + len(phrase.split())] == phrase.split())
        starts = [i for i, _ in places]
        assert KNOWN.scan(text)[:5] == (len(found), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places})))
