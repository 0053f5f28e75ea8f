"""Recognition of software and content licences by what their notices say.

Notices are compared word by word, whatever signs stand between the words, so line breaks, punctuation and comment signs
don't matter. A notice is either a sentence of the licence itself or words that grant a licence by its name, such as
"is released under the MIT License". A licence is recognised where the notices of its rule follow each other in the text,
no other known notice between them. Rules are tried in order and a notice serves one licence only.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.llm.tables import read_corpus

# In all wordings a space stands for any signs between two words, ``~`` for any or none, ``{some}`` for up to twelve words, and ``{v}`` for a version
# number, which becomes part of the licence's name.
#: Sentences of the licences themselves.
SENTENCES = {
    "apache-file": "you may not use (?:this|these) files? except in compliance with the license",
    "apache-copy": "you may obtain a copy of the license at https? www apache org licenses license 2 0",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
                 "documentation files the software to deal in the software without restriction including without limitation the "
                 "rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit "
                 "persons to whom the software is furnished to do so subject to the following conditions",
    "mit-keep": "the above copyright notice and this permission notice (?:including the next paragraph )?shall be included in all "
                "copies or substantial portions of the software",
    "isc-grant": "permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee is hereby "
                 "granted provided that the above copyright notice and this permission notice appear in all copies",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification are permitted provided that the "
                 "following conditions are met",
    "bsd-source": "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following "
                  "disclaimer in the documentation and or other materials provided with the distribution",
    "bsd-names": "(?:neither )?the names? of {some}may (?:not )?be used to endorse or promote products derived from this software without "
                 "specific prior written permission",
    "cc0-waiver": "waived all copyright and related or neighbou?ring rights to",
    "unlicense": "this is free and unencumbered software released into the public domain",
}
#: Words that grant the licence named behind them.
GRANT = ("(?:licen[sc]ed|released|distributed|available|published|provided|covered|governed|offered|modify it|licenses this file to you|"
         "subject) (?:under|by|to) (?:the )?(?:terms (?:and conditions )?of )?(?:either )?(?:of )?(?:version (?P<v>[0-9]+(?:[.][0-9]+)*) of )?"
         "(?:the |an? )?")
_GNU = ("(?: [al]?gpl)?(?: as published by the free software foundation)?(?: either)?(?:{v})?(?: of the licen[sc]e)?"
        "(?: as published by the free software foundation)?(?: or (?:at your option )?(?:any )?later(?: version)?)?")
_CC = {"by-nc-sa": " non~commercial share~alike", "by-nc-nd": " non~commercial no~deriv(?:ative)?s", "by-nc": " non~commercial",
       "by-sa": " share~alike", "by-nd": " no~deriv(?:ative)?s", "by": ""}
#: How licences are named behind such words; longer names stand before those that they begin with.
NAMES = {
    "apache": "apache(?: software)?(?: licen[sc]e)?(?:{v})?(?:\\s+licen[sc]e)?",
    "lgpl": "(?:gnu )?(?:(?:lesser|library) general public licen[sc]e|lgpl)" + _GNU,
    "agpl": "(?:gnu )?(?:affero general public licen[sc]e|agpl)" + _GNU,
    "gpl": "(?:gnu )?(?:general public licen[sc]e|gpl)" + _GNU,
    "mpl": "(?:mozilla public licen[sc]e|mpl)(?:{v})?",
    "mit": "(?:mit|expat)(?: licen[sc]e|(?=[.,;)/]|[^a-z0-9]*$|[^a-z0-9\n]*\n| or | and ))",
    "isc": "isc licen[sc]e",
    "bsd-3": "(?:(?:bsd 3 clause|(?:3 clause|three clause|new|modified|revised) bsd)(?: licen[sc]e)?)",
    "bsd-2": "(?:(?:bsd 2 clause|(?:2 clause|two clause|simplified) bsd)(?: licen[sc]e)?)",
    "bsd": "bsd(?: style)? licen[sc]e",
    **{f"cc-{k}": f"(?:creative commons )?(?:cc {k.replace('-', ' ')}|attribution{words})(?:{{v}})?(?: (?:international|unported|generic))?(?:\\s+licen[sc]e)?"
       for k, words in _CC.items()},
    "cc0": "(?:creative commons )?(?:cc0|zero)(?:{v})?(?: universal)?(?:\\s+licen[sc]e)?",
    "unlicense-name": "unlicense",
}
#: Licences and the notices that state them, the most telling rules first.
RULES = [
    ("Apache-{v}", ["apache", "apache-file", "apache-copy"]), ("Apache-{v}", ["apache", "apache-file"]), ("Apache-{v}", ["apache"]),
    ("GPL-{v}", ["gpl"]), ("LGPL-{v}", ["lgpl"]), ("AGPL-{v}", ["agpl"]), ("MPL-{v}", ["mpl"]),
    ("MIT", ["mit-grant", "mit-keep"]), ("MIT", ["mit"]), ("ISC", ["isc-grant"]), ("ISC", ["isc"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]), ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("BSD-3-Clause", ["bsd-3"]), ("BSD-2-Clause", ["bsd-2"]), ("BSD", ["bsd"]),
    *[(f"CC-{k.upper()}-{{v}}", [f"cc-{k}"]) for k in _CC], ("CC0-{v}", ["cc0"]), ("CC0-1.0", ["cc0-waiver"]),
    ("Unlicense", ["unlicense"]), ("Unlicense", ["unlicense-name"]),
]
#: Characters of other text that may stand between two notices of one rule.
MAX_GAP = 500
#: How far before a grant the start of its sentence is looked for.
OPENING_CHARS = 300
# Some languages begin a comment line with a word.
_BETWEEN = r"[\W_]++(?:(?:dnl|rem|c)[\W_]++)?"
_VERSION = r"(?:[^a-z0-9.]*(?:version|v[.]?)[^a-z0-9]*|[ ,(-]{0,2})(?P<v>[0-9]+(?:[.][0-9]+)*)"


_BORDER = re.compile(r"[.!?](?=\s)|\n[^A-Za-z0-9]*\n|\n(?=[^A-Za-z0-9\n]*[A-Z])")
_LEADING = re.compile(r"[\W_]*(?:(?:dnl|rem|c)\s[\W_]*)?", re.I)
#: A sentence with such a word before the grant talks about licences and grants none.
_DOUBT = re.compile(r"\b(?:not|never|nor|if|whether|when|many|most|were|was|would|could|should|isn|aren)\b", re.I)
#: Every notice has one of these.
_HINTS = ("licens", "licenc", "permission", "redistribution", "unencumbered", "waived", "gpl", "cc", "commons", "apache", "mit", "mpl", "expat")


def _wording(words: str) -> re.Pattern:
    """Pattern of a wording, for text in lower case."""
    return re.compile(words.replace("{some}", r"(?:[^\W_]++ ){0,12}?").replace(" ", _BETWEEN).replace("~", r"[\W_]*").replace("{v}", _VERSION))


_SENTENCES = {name: _wording(words + "(?![a-z0-9])") for name, words in SENTENCES.items()}
_NAMES = {name: _wording(words + "(?![a-z0-9])") for name, words in NAMES.items()}
_GRANT = _wording("(?<![a-z0-9])" + GRANT)
#: Between two licences that one grant names.
_ALSO = re.compile(r"[^a-z0-9(.]*(?:\([^()]{0,200}\)[^a-z0-9.]*)?(?:(?:and|or)[^a-z0-9]+)*(?:(?:the|an?|under)[^a-z0-9]+)*")


def _opening(text: str, at: int) -> int | None:
    """Start of the sentence that grants a licence from ``at`` on; None if the sentence only talks about it."""
    if text[at].isupper():
        return at
    first = max(0, at - OPENING_CHARS)
    before = text[first:at]
    borders = [m.end() for m in _BORDER.finditer(before)]
    start = borders[-1] if borders else 0
    if _DOUBT.search(before, start):
        return None
    if first and not borders:
        return at
    return _LEADING.match(text, first + start).end()


def find_notices(text: str) -> list[tuple[int, int, str, str]]:
    """Start, end, name and version of all known notices in a text, in order."""
    plain = text.replace("\u0130", "i").lower()  # the only letter that would become two
    if not any(h in plain for h in _HINTS):
        return []
    seen = [(m.start(), m.end(), name, "") for name, wording in _SENTENCES.items() for m in wording.finditer(plain)
            if not plain[m.start() - 1 : m.start()].isalnum()]
    for grant in _GRANT.finditer(plain):
        start, at, version = _opening(text, grant.start()), grant.end(), grant["v"]
        while start is not None and (hit := next(((n, m) for n, w in _NAMES.items() if (m := w.match(plain, at))), None)):
            name, named = hit
            seen.append((start, named.end(), name, version or named.groupdict().get("v") or ""))
            at = start = _ALSO.match(plain, named.end()).end()
            version = None
    return sorted(seen)


def find_licences(text: str | None) -> list[dict]:
    """Licences stated in a text, in order: name, and start and end of their notices in characters."""
    seen = find_notices(text or "")
    out, used = [], set()
    for name, rule in RULES:
        for k in range(len(seen) - len(rule) + 1):
            part = seen[k : k + len(rule)]
            if used.isdisjoint(range(k, k + len(rule))) and [s[2] for s in part] == rule and all(
                    b[0] - a[1] <= MAX_GAP for a, b in zip(part, part[1:], strict=False)):
                used.update(range(k, k + len(rule)))
                version, end = next((s[3] for s in part if s[3]), ""), part[-1][1]
                out.append({"licence": name.replace("{v}", version).rstrip("-"), "start": part[0][0],
                            "end": end + (text[end : end + 1] in (".", "!", ":", ";"))})
    return sorted(out, key=lambda x: x["start"])


_FOUND = pa.list_(pa.struct([("licence", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def _finder() -> Callable[[Column], Column]:
    @F.arrow_udf("array<struct<licence:string,start:bigint,end:bigint>>")
    def find(texts: pa.Array) -> pa.Array:
        return pa.array([find_licences(t.as_py()) for t in texts], _FOUND)
    return find


def scan_licences(docs: DataFrame) -> DataFrame:
    """Add ``licences``: an array of (licence, start, end) in text order; empty for null texts and texts without any.

    All other columns stay; a column named licences is replaced. Repeated rows get equal answers.
    """
    return docs.withColumn("licences", _finder()(F.col("text")))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the licences that it states, how many, and where the first stands."""
    found = scan_licences(read_corpus(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.array_join(F.array_distinct("licences.licence"), ",").alias("licences"),
                        F.size("licences").cast("long").alias("n_licences"), F.get("licences", F.lit(0))["start"].alias("first_start"))
