"""Cut and rearranged texts against a plain version, and back to the text."""

import random
import re
from hashlib import sha256

from pyspark.sql import functions as F

from orderlake.llm import middle_filling

ODD = [None, "", "a", " ", "no<P>marker", "x<S>", "<M>", "$1 \\2 <p>", "é" * 9 + "abc😀def", "line\nline\r\n", "word " * 60_000, "ab" * 300_000]


def expected(doc_id, text):
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_parts_equal_plain_python_and_texts_come_back(spark, documents):
    rng = random.Random(5)
    texts = ODD * 3 + ["".join(rng.choice("abC 1.é\n$") for _ in range(rng.randrange(40))) for _ in range(300)]
    rows = [(i, t, "s") for i, t in enumerate(texts)] + [(None, "two words", None)] * 2
    made = middle_filling.fill_in_middle(documents(rows, ", n long, form long, output long"))
    got = made.select("*", middle_filling.restore_text(F.col("output"), F.col("form")).alias("restored")).collect()
    assert len(got) == len(rows)
    texts = {i: t for i, t, _ in rows}
    forms = set()
    for r in got:
        assert tuple(r)[1:6] == expected(r.doc_id, texts[r.doc_id])
        assert r.restored == (texts[r.doc_id] or "")
        forms.add(r.form)
    assert forms == {"plain", "psm", "spm"}
    assert middle_filling.fill_in_middle(documents([])).count() == 0
