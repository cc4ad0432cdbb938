"""Licence scans by recognising sentences and matching their order against rules."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

#: Sentences of well-known licences and notices, by identifier.
SENTENCES = {
    "apache-notice": "Licensed under the Apache License, Version 2.0",
    "apache-comply": "you may not use this file except in compliance with the License",
    "apache-as-is": "distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied",
    "mit-notice": "Released under the MIT License",
    "mit-licensed": "Licensed under the MIT License",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    "mit-include": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software",
    "mit-as-is": "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "bsd-source": "Redistributions of source code must retain the above copyright notice",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice",
    "bsd-names": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products",
    "gpl-3-notice": "This work is licensed under the GNU General Public License, version 3",
    "gpl-free": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
    "gpl-3-later": "either version 3 of the License, or (at your option) any later version",
    "gpl-2-later": "either version 2 of the License, or (at your option) any later version",
    "mpl-2-notice": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "cc-by-nc-4": "Licensed under CC BY-NC 4.0",
    "cc-by-sa-4": "Licensed under CC BY-SA 4.0",
    "cc-by-4": "Licensed under CC BY 4.0",
    "cc0": "dedicated to the public domain under CC0 1.0",
    "rights-reserved": "All rights reserved",
}
#: Stands above many licences too, so it counts only in a text that grants none.
RESERVED = "rights-reserved"

#: A licence is found where these sentences stand in this order with no other licence
#: sentence between them. Of rules that match at one place the longest wins.
RULES = {
    ("apache-notice",): "Apache-2.0",
    ("apache-notice", "apache-comply", "apache-as-is"): "Apache-2.0",
    ("mit-notice",): "MIT",
    ("mit-licensed",): "MIT",
    ("mit-grant", "mit-include", "mit-as-is"): "MIT",
    ("isc-grant",): "ISC",
    ("bsd-grant", "bsd-source", "bsd-binary"): "BSD-2-Clause",
    ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names"): "BSD-3-Clause",
    ("gpl-3-notice",): "GPL-3.0-only",
    ("gpl-free", "gpl-3-later"): "GPL-3.0-or-later",
    ("gpl-free", "gpl-2-later"): "GPL-2.0-or-later",
    ("mpl-2-notice",): "MPL-2.0",
    ("cc-by-nc-4",): "CC-BY-NC-4.0",
    ("cc-by-sa-4",): "CC-BY-SA-4.0",
    ("cc-by-4",): "CC-BY-4.0",
    ("cc0",): "CC0-1.0",
    ("rights-reserved",): "proprietary",
}

_WORD = re.compile(r"[^\W_]+")


def normalised(sentence: str) -> str:
    """Lower-case words joined by single spaces; line breaks, comment signs and punctuation go."""
    return " ".join(_WORD.findall(sentence.lower()))


class Recogniser:
    """Finds known sentences in a text wherever they are wrapped, quoted or commented."""

    def __init__(self, sentences: dict[str, str], rules: dict[tuple[str, ...], str]):
        between = r"[\W_]+"
        ordered = sorted(((normalised(s), k) for k, s in sentences.items()), key=lambda x: -len(x[0]))
        # a sentence is looked up by its first two words, then compared as a whole
        self.known: dict[str, list[tuple[re.Pattern, str]]] = {}
        for words, name in ordered:
            first = " ".join(words.split()[:2])
            whole = re.compile(between.join(map(re.escape, words.split())) + r"(?![^\W_])", re.I)
            self.known.setdefault(first, []).append((whole, name))
        starts = "|".join(between.join(map(re.escape, f.split())) for f in self.known)
        self.start = re.compile(rf"(?<![^\W_])(?:{starts})(?![^\W_])", re.I)
        self.rules = sorted(rules.items(), key=lambda r: -len(r[0]))

    def sentences(self, text: str) -> list[tuple[int, int, str]]:
        """Known sentences in order: start, end and identifier."""
        found, at = [], 0
        while m := self.start.search(text, at):
            at = m.end()
            for whole, name in self.known[normalised(m[0])]:
                if s := whole.match(text, m.start()):
                    found.append((s.start(), s.end(), name))
                    at = s.end()
                    break
        return found

    def licences(self, text: str) -> list[dict]:
        found = self.sentences(text)
        return self._matched([s for s in found if s[2] != RESERVED]) or self._matched([s for s in found if s[2] == RESERVED])

    def _matched(self, found: list[tuple[int, int, str]]) -> list[dict]:
        out, i = [], 0
        names = tuple(name for *_, name in found)
        while i < len(found):
            for rule, licence in self.rules:
                if names[i: i + len(rule)] == rule:
                    out.append({"licence": licence, "start": found[i][0], "end": found[i + len(rule) - 1][1], "sentences": list(rule)})
                    i += len(rule)
                    break
            else:
                i += 1
        return out


def licence_scan(docs: DataFrame, sentences: dict[str, str] = SENTENCES, rules: dict[tuple[str, ...], str] = RULES) -> DataFrame:
    """``doc_id`` and ``licences`` for every whole text.

    ``licences`` lists what was found in order: ``licence``, ``start`` and ``end`` (characters) and
    the identifiers of its ``sentences``. A null, empty or unlicensed text has an empty list. Sentences
    that complete no rule are passed over. "All rights reserved" is ``proprietary`` where no licence is granted. Repeated rows are scanned each.
    """
    found = pa.list_(pa.struct([("licence", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("sentences", pa.list_(pa.string()))]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scan = Recogniser(sentences, rules)
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([scan.licences(t.as_py() or "") for t in batch.column(1)], found)], ["doc_id", "licences"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, licences array<struct<licence: string, start: int, end: int, sentences: array<string>>>")
