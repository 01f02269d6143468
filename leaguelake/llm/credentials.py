"""Finding secrets in texts, among them literals that only their names give away.

Three patterns find assignments to telling names, access keys and long hexadecimal
strings. Beyond them, the text is read as source code or configuration. A first pass
pairs names with what is assigned to them: literals, also in several parts, values without
quotes, values nested below a name, and elements of XML. A second pass follows names that
stand for other names, wherever those get their values. Each literal is then scored by what
it looks like and what the names that reach it mean. Assignments in comments count too,
since a secret is as public there.
"""

from __future__ import annotations

import hashlib
import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaguelake.llm.common import table

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{16,}")
LEAST_ASSIGNED = 12

#: name = literal or name = other name, with the quotes, declarations and arrows of common
#: languages and formats. Names start a statement, an object entry or an argument.
PAIR = re.compile(r"""
    (?<![\w.$-]) ["']? (?P<name>[A-Za-z_$][\w$.-]*) ["']? [ \t]* (?: : [ \t]* [A-Za-z]\w* [ \t]* (?==) )?
    (?: :=|=>|=(?!=)|: ) [ \t]*
    (?: "(?P<double>(?:[^"\\\n]|\\.)*)" | '(?P<single>(?:[^'\\\n]|\\.)*)' | (?P<other>[A-Za-z_$][\w$.]*) (?=[ \t]*(?:[;,)\]}\n+]|$)) )
""", re.X | re.A)
#: name=value or name: value without quotes, alone on a line, as in .env, YAML, INI and properties files.
#: Calls, subscripts, shell variables and names before a closing sign are source code, not values.
SETTING = re.compile(r"""
    ^ [ \t]* (?: - [ \t]+ )? (?: (?:export|set|env) [ \t]+ )? ["']? (?P<name>[A-Za-z_$][\w$.-]*) ["']? [ \t]* [:=] [ \t]*
    (?: (?P<code> [A-Za-z_$][\w$.]* (?: [(\[] | [;,)\]}]+ [ \t\r]* $ ) | \$(?-i:[A-Z_][A-Z0-9_]*) [ \t\r]* $ )
      | (?P<value>[^\s"'=>]\S*) (?: [ \t]+ [#;] [^\n]* )? [ \t\r]* $ )
""", re.X | re.M | re.I | re.A)
#: Further parts of a literal: joined by an operator, also over lines and comments, or right behind.
MORE = re.compile(r"""
    (?: [ \t]* (?:\+|\.\.?|&|\|\|) [ \t]* (?: (?:\#|//)[^\n]* )? (?: \r?\n[ \t]* )? | [ \t]* (?: \r?\n[ \t]* (?: \+|\.|& ) [ \t]* )? (?=["']) )
    (?: "(?P<double>(?:[^"\\\n]|\\.)*)" | '(?P<single>(?:[^'\\\n]|\\.)*)' | (?P<other>[A-Za-z_$][\w$.]*) (?![\w$.]|[ \t]*[(\[]) )
    (?![ \t]*[:=])
""", re.X | re.A)
#: A name whose value is nested below it, by indentation or in braces.
PARENT = re.compile(r"""^(?P<indent>[ \t]*)(?:-[ \t]+)?["']?(?P<name>[A-Za-z_$][\w$.-]*)["']?[ \t]*(?::[ \t]*[{\[>|]?-?|=>?[ \t]*[{\[])[ \t\r]*$""", re.M | re.A)
INLINE_PARENT = re.compile(r"""["']?(?P<name>[A-Za-z_$][\w$.-]*)["']?[ \t]*(?::|=>?)[ \t]*\{(?P<block>[^{}\n]+)\}""", re.A)
#: Nested values without a name of their own, and names that only say that a value follows.
BARE = re.compile(r"""^[ \t]+(?:-[ \t]+)?["']?(?P<value>[^\s"'<>{}\[\],]+)["']?,?[ \t\r]*$""", re.M)
VALUE_NAMES = {"value", "data", "content", "default", "text", "string", "plain", "plaintext", "current"}
#: <name>value</name>, and attributes as in <add key="name" value="value"/>.
ELEMENT = re.compile(r"""<(?P<name>[A-Za-z_][\w.:-]*)(?:[ \t][^<>]*)?>(?P<value>[^<>\s]+)</(?P=name)[ \t]*>|\b(?:name|key)=["'](?P<key>[^"'<>]+)["'][ \t]+value=["'](?P<of_key>[^"'<>]+)["']""", re.A)
#: What the words of a name say about the literal: these alone are enough ...
STRONG = {"password", "passwd", "passphrase", "pwd", "secret", "credential", "credentials"}
#: ... and these need a literal that looks random.
WEAK = {"token", "key", "auth", "apikey", "private", "signature", "bearer", "salt", "pass"}
PLACEHOLDER = re.compile(r"(?i)^(?:x+|\*+|\.+|-+|<.*>|\$\{.*\}|\{\{.*\}\}|%\w+%|changeme|example.*|your[_-].*|none|null|true|false|todo)$")
LEAST_SCORE = 3
LEAST_LITERAL = 8
#: Names that are followed from one to the next.
MOST_STEPS = 20
PARTS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+|\d+")


def name_score(name: str) -> int:
    """2 for names that mean a secret, 1 for those that may, 0 for others."""
    parts = {p.lower() for p in PARTS.findall(name)}
    return 2 if parts & STRONG else 1 if parts & WEAK else 0


def literal_score(literal: str) -> int:
    """How much a literal looks like a secret: up to 2, and -9 if it can't be one."""
    if len(literal) < LEAST_LITERAL or PLACEHOLDER.match(literal) or re.search(r"\s", literal):
        return -9
    counts = Counter(literal)
    entropy = -sum(n / len(literal) * math.log2(n / len(literal)) for n in counts.values())
    kinds = sum(bool(re.search(k, literal)) for k in ("[a-z]", "[A-Z]", "[0-9]", r"[^\w\s]"))
    return int(entropy >= 3) + int(kinds >= 2)


Span = tuple[int, int]


class Assignments:
    """What a text assigns to names: ``parts`` by place, each a literal's span or another name."""

    def __init__(self, text: str):
        self.text = text
        self.parts: dict[int, tuple[str, list[Span | str]]] = {}
        if ":" in text or "=" in text:
            self._read_statements()
            self._read_nested()
        if "</" in text or "value=" in text:
            for m in ELEMENT.finditer(text):
                group = "value" if m["name"] else "of_key"
                self.parts[m.start(group)] = m["name"] or m["key"], [m.span(group)]
        self.places: dict[str, list[int]] = {}
        for at, (name, _) in sorted(self.parts.items()):
            self.places.setdefault(name, []).append(at)

    @staticmethod
    def _part(m: re.Match) -> Span | str:
        return m["other"] or m.span("double" if m["double"] is not None else "single")

    def _read_statements(self) -> None:
        for m in PAIR.finditer(self.text):
            parts, end = [self._part(m)], m.end()
            while more := MORE.match(self.text, end):
                parts.append(self._part(more))
                end = more.end()
            self.parts[m.start("name")] = m["name"], parts
        for m in SETTING.finditer(self.text):
            # A value without quotes is a literal unless it is the name of one.
            if m["value"] and len(self.parts.get(m.start("name"), ("", []))[1]) < 2:
                self.parts[m.start("name")] = m["name"], [m["value"], m.span("value")]

    def _read_nested(self) -> None:
        """Values below a telling name belong to it, if they have no telling name of their own."""
        blocks = [(m["name"], *m.span("block")) for m in INLINE_PARENT.finditer(self.text) if name_score(m["name"])]
        for m in PARENT.finditer(self.text):
            if name_score(m["name"]):
                below = re.compile(rf"(?:\n[ \t\r]*(?=\n|\Z)|\n{m['indent']}[ \t][^\n]*)*").match(self.text, m.end())
                blocks.append((m["name"], m.end(), below.end()))
                for bare in BARE.finditer(self.text, m.end(), below.end()):
                    if bare.start("value") > m.end() and not re.search(r"[:=]", bare["value"]):
                        self.parts.setdefault(bare.start("value"), (m["name"], [bare.span("value")]))
        for parent, start, end in blocks:
            for at in [at for at in self.parts if start <= at < end]:
                name, parts = self.parts[at]
                if name.lower() in VALUE_NAMES:
                    self.parts[at] = parent, parts

    def literal(self, at: int, seen: frozenset[int] = frozenset()) -> tuple[Span, str] | None:
        """The span and text of the literal that the assignment at ``at`` gives its name. Names
        stand for what they were assigned last, or else for what they get later."""
        _, parts = self.parts[at]
        if len(parts) == 2 and isinstance(parts[0], str) and self.text[slice(*parts[1])] == parts[0]:
            return self._named(parts[0], at, seen) or (parts[1], parts[0])
        found = [(part, self.text[slice(*part)]) if isinstance(part, tuple) else self._named(part, at, seen) for part in parts]
        found = [x for x in found if x]
        if not found:
            return None
        own = [part for part in parts if isinstance(part, tuple)]
        return (own[0][0], own[-1][1]) if own else found[0][0], "".join(value for _, value in found)

    def _named(self, name: str, at: int, seen: frozenset[int]) -> tuple[Span, str] | None:
        places = self.places.get(name, [])
        before = bisect_left(places, at)
        for place in [*places[max(before - 1, 0):before], *places[before:before + 2]]:
            if place != at and place not in seen and len(seen) < MOST_STEPS:
                return self.literal(place, seen | {at})
        return None


def named_literals(text: str) -> list[Span]:
    """Spans of the literals that their names, or names assigned from them, give away. A
    literal in several parts has one span, from its first part to its last."""
    assigned, found = Assignments(text), set()
    for at, (name, _) in assigned.parts.items():
        if (named := name_score(name)) and (literal := assigned.literal(at)) and named + literal_score(literal[1]) >= LEAST_SCORE:
            found.add(literal[0])
    return sorted(found)


def secret_spans(text: str | None) -> list[tuple[int, int, int]]:
    """(start, kind, end) by start; kinds 0 to 3 are those of KINDS. Offsets are code points."""
    text = text or ""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= LEAST_ASSIGNED]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found + [(a, 3, b) for a, b in named_literals(text)])


KINDS = ("assign", "access", "hex", "literal")


def find_secrets(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Each row's key with its secrets: numbers by kind, a digest of the spans that the
    patterns found, and all spans as kind:start:end. NULL texts have none. Repeated rows
    are each scanned."""

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                spans = secret_spans(text)
                counts = Counter(k for _, k, _ in spans)
                name = [f"{KINDS[k]}:{a}:{b}" for a, k, b in spans]
                base = ",".join(x for x in name if not x.startswith("literal"))
                rows.append((counts[0], counts[1], counts[2], hashlib.sha256(base.encode()).hexdigest(), ",".join(name), counts[3]))
            out = pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_literal"])
            out.insert(0, "doc", batch["doc"].to_numpy())
            yield out

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("doc"), F.col(text).alias("text")).mapInPandas(
        scan, f"doc {kind}, n_assign long, n_access long, n_hex long, base_sha256 string, spans string, n_literal long")


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets of every document of ``documents``."""
    return find_secrets(table(spark, data_dir, "documents")).withColumnRenamed("doc", "doc_id")
