"""What dirty table cells look like: integers, numbers, scores and team labels.

Four ways to treat a bad cell exist and stay distinct: reject the grid
(``strict`` integers), default the value (scores become ``0–0``), use a
sentinel (blank positions become -1) and drop the row (unparsable goals).
"""

from __future__ import annotations

EN_DASH = "–"

# An integer cell: optional ASCII spaces, an optional sign, ASCII digits.
INTEGER_PATTERN = r"^ *[+-]?[0-9]+ *$"
# A decimal number: optional sign, digits with optional fraction and exponent.
DECIMAL_PATTERN = r"^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *$"

# Markers removed from standings team cells, literally and in this order:
# relegated and champion suffixes, lettered footnotes and numbered notes.
STANDINGS_TEAM_MARKERS = [" (D)", " (C)", "[a]", "[b]", "[c]", "[d]", "[Nota 1]", "[Nota 2]"]
