"""Plain text from rich text (RTF) narratives, with built-in string functions.

Text that starts with ``{\\rtf`` after leading white space is read token by
token: ``\\par`` and ``\\line`` become a line feed, ``\\'hh`` the Windows-1252
character hh, ``\\\\``, ``\\{`` and ``\\}`` their literal character; other
control words (letters, optional signed number, one optional space) and other
escapes are removed, as are the remaining group braces; spaces and line feeds
at both ends are stripped.  Other text is returned unchanged.  Empty results
are NULL.

The conversion is a fixed sequence of ``regexp_replace`` passes over private
use placeholder characters, so it runs inside whole-stage code generation with
no Python in the loop.  Escaped backslash pairs are replaced first, left to
right, which reproduces the left-to-right tokenisation for every later token.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholders (Unicode private use area) protecting escaped characters.
P_BACKSLASH = "\ue000"
P_OPEN = "\ue001"
P_CLOSE = "\ue002"
P_HEX = "\ue003"
P_WORD_START = "\ue004"
P_WORD_END = "\ue005"


def _cp1252_high() -> list[str]:
    """Characters of bytes 0x80-0x9F in Windows-1252 (undefined bytes keep their code)."""
    out = []
    for b in range(0x80, 0xA0):
        try:
            out.append(bytes([b]).decode("cp1252"))
        except UnicodeDecodeError:
            out.append(chr(b))
    return out


CP1252_HIGH = _cp1252_high()


def _lit(s: str) -> str:
    """A Spark SQL string literal (backslashes and quotes escaped)."""
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'").replace("\n", "\\n") + "'"


def _uni(s: str) -> str:
    """Placeholder characters as SQL literal text."""
    return _lit(s)


def strip_rtf_sql(text: str) -> str:
    """Spark SQL expression applying the rich-text rules to ``text``."""
    s = f"regexp_replace({text}, {_lit(r'\\\\')}, {_uni(P_BACKSLASH)})"
    s = f"regexp_replace({s}, {_lit(r'\\\{')}, {_uni(P_OPEN)})"
    s = f"regexp_replace({s}, {_lit(r'\\\}')}, {_uni(P_CLOSE)})"
    # Mark every control word with its letters, then resolve the two line breaks.
    s = f"regexp_replace({s}, {_lit(r'\\([a-zA-Z]+)(-?[0-9]+)? ?')}, {_uni(P_WORD_START + '$1' + P_WORD_END)})"
    s = f"regexp_replace({s}, {_uni(P_WORD_START + '(par|line)' + P_WORD_END)}, {_lit(chr(10))})"
    s = f"regexp_replace({s}, {_uni(P_WORD_START + '[a-zA-Z]+' + P_WORD_END)}, '')"
    s = f"regexp_replace({s}, {_lit(r"\\'([0-9a-fA-F]{2})")}, {_uni(P_HEX + '$1')})"
    s = f"regexp_replace({s}, {_lit(r'(?s)\\.?')}, '')"
    s = f"regexp_replace({s}, '[{{}}]', '')"
    high = "array(" + ", ".join(_lit(c) for c in CP1252_HIGH) + ")"
    code = "CAST(conv(substring(x, 1, 2), 16, 10) AS INT)"
    decode = (f"CASE WHEN i = 0 THEN x ELSE concat(CASE WHEN {code} BETWEEN 128 AND 159 "
              f"THEN element_at({high}, {code} - 127) ELSE chr({code}) END, substring(x, 3)) END")
    s = f"array_join(transform(split({s}, {_uni(P_HEX)}, -1), (x, i) -> {decode}), '')"
    s = f"translate({s}, {_uni(P_BACKSLASH + P_OPEN + P_CLOSE)}, {_lit('\\{}')})"
    s = f"regexp_replace({s}, {_lit('^[ \\n]+|[ \\n]+$')}, '')"
    return s


def plain_text_sql(text: str) -> str:
    """Plain text of a narrative: RTF converted, other text unchanged, '' as NULL."""
    start = _lit(r"^\s*\{\\rtf")
    return f"nullif(CASE WHEN {text} RLIKE {start} THEN {strip_rtf_sql(text)} ELSE {text} END, '')"


def plain_text(text: str) -> Column:
    return F.expr(plain_text_sql(text))
