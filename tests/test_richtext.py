"""Rich-text conversion against a direct token-by-token reading of the rules."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from specimatch.functions.richtext import plain_text


def tokens_reference(text):
    """Straightforward left-to-right tokenizer of the rules, written for the test."""
    if text is None:
        return None
    if not re.match(r"^\s*\{\\rtf", text):
        return text if text != "" else None
    out, i, n = [], 0, len(text)
    while i < n:
        ch = text[i]
        if ch == "\\":
            nxt = text[i + 1] if i + 1 < n else ""
            if nxt in ("\\", "{", "}"):
                out.append(nxt)
                i += 2
            elif nxt == "'" and re.match(r"[0-9a-fA-F]{2}", text[i + 2:i + 4]):
                b = int(text[i + 2:i + 4], 16)
                try:
                    out.append(bytes([b]).decode("cp1252"))
                except UnicodeDecodeError:
                    out.append(chr(b))
                i += 4
            elif nxt.isascii() and nxt.isalpha():
                m = re.match(r"([a-zA-Z]+)(-?[0-9]+)? ?", text[i + 1:])
                if m.group(1) in ("par", "line"):
                    out.append("\n")
                i += 1 + m.end()
            else:
                i += 2 if nxt else 1
        elif ch in "{}":
            i += 1
        else:
            out.append(ch)
            i += 1
    s = "".join(out).strip(" \n")
    return s or None


CASES = [
    "{\\rtf1 note 4}",
    "{\\rtf1\\ansi caf\\'e9\\par ok}",
    "note 5",
    "",
    None,
    "  {\\rtf1\\ansi\\ansicpg1252\\deff0\\uc1 \\pard\\plain\\f0\\fs20 Called cells.\\par }",
    "{\\rtf1 a\\\\par b\\{c\\} \\'80\\'9d \\line x\\-y\\~z\\*\\generator w;}",
    "{\\rtf1 \\b-12 bold\\b0  \\'zz end\\",
    "   padded plain   ",
]


def test_examples(spark):
    df = spark.createDataFrame([(c,) for c in CASES], "t string")
    got = [r[0] for r in df.select(plain_text("t")).collect()]
    assert got == [tokens_reference(c) for c in CASES]
    assert got[0] == "note 4" and got[1] == "café\nok" and got[2] == "note 5"


ALPHABET = st.sampled_from(["\\", "{", "}", "'", "e", "9", "8", "0", "par", "line", " ", "\n",
                            "b", "-", "1", "x", "é", "*", "~"])


@settings(max_examples=60, deadline=None)
@given(st.lists(st.lists(ALPHABET, max_size=25).map("".join), min_size=20, max_size=20))
def test_random_rtf_matches_reference(spark, bodies):
    texts = ["{\\rtf1 " + b + "}" for b in bodies]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(plain_text("t")).collect()]
    assert got == [tokens_reference(t) for t in texts]
