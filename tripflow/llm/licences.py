"""Recognise licences from the order of their sentences.

Every sentence is brought to a normal form and looked up among known licence
sentences. The identifiers found in a text, in order, are then matched against
rules, each a sequence of identifiers that makes up one licence notice.
"""

from __future__ import annotations

import regex
from pyarrow import RecordBatch
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.arrow import map_batches

# Names of licences as they follow "licensed under the" and the like.
NAMES = {
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache License v2.0", "Apache Software License 2.0", "Apache 2.0 License", "Apache 2.0"],
    "MIT": ["MIT License", "MIT Licence", "MIT", "Expat License"],
    "BSD": ["BSD License", "BSD Licence", "BSD", "New BSD License", "Modified BSD License", "Simplified BSD License"]
    + [name for n in "234" for name in (f"BSD {n}-Clause", f"BSD {n}-Clause License", f"{n}-Clause BSD License")],
    "ISC": ["ISC License", "ISC"],
    "MPL-2.0": ["Mozilla Public License 2.0", "Mozilla Public License, version 2.0", "Mozilla Public License, v. 2.0", "Mozilla Public License v2.0", "MPL 2.0"],
    "EPL-2.0": ["Eclipse Public License 2.0", "Eclipse Public License, version 2.0", "Eclipse Public License v. 2.0", "Eclipse Public License v. 2.0 which is available at", "EPL 2.0"],
    "CC0-1.0": ["CC0", "CC0 1.0", "CC0 1.0 Universal", "Creative Commons Zero v1.0 Universal", "Creative Commons CC0 1.0 Universal License"],
}
GNU = {"GPL": "General Public License", "LGPL": "Lesser General Public License", "AGPL": "Affero General Public License"}
GNU_VERSIONS = [("GPL", "2.0"), ("GPL", "3.0"), ("LGPL", "2.1"), ("LGPL", "3.0"), ("AGPL", "3.0")]
for short, version in GNU_VERSIONS:
    NAMES[f"{short}-{version}"] = [
        f"{name}{before}{number}{after}"
        for name in (f"GNU {GNU[short]}", f"GNU {short}", short)
        for before in (", version ", " v", " ", "v")
        for number in {version, version.removesuffix(".0")}
        for after in ("", " only", " or later", " or any later version")
    ]
PARTS = {"BY": "Attribution", "SA": "ShareAlike", "NC": "NonCommercial", "ND": "NoDerivatives"}
for kind in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND"):
    for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
        words = "-".join(PARTS[part] for part in kind.split("-"))
        spelled = {words, words.replace("ShareAlike", "Share Alike").replace("NonCommercial", "Non-Commercial").replace("NoDerivatives", "NoDerivs")}
        NAMES[f"CC-{kind}-{version}"] = [f"CC {kind} {version}"] + [
            f"Creative Commons {name} {version}{where}{after}" for name in spelled for where in ("", " International", " Unported", " Generic") for after in ("", " License", " Licence")
        ] + [f"Creative Commons {name} {licence} {version}" for name in spelled for licence in ("License", "Licence")]
NAMING = [f"{verb} under" for verb in ("licensed", "released", "distributed", "published", "available")] + ["subject to the terms of"]

# Other known sentences: identifier, then its wordings in full or as they are commonly shortened.
MIT_GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), "
    "to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
    "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so"
)
BSD_GRANT = "Redistribution and use in source and binary forms, with or without modification, are permitted"
GNU_GRANT = "you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation"
ISC_GRANT = "Permission to use, copy, modify, {} distribute this software for any purpose with or without fee is hereby granted"
SENTENCES = {
    "apache-2-compliance": ["you may not use this file except in compliance with the License."],
    "apache-2-copy": ["You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"],
    "apache-2-title": ["Apache License Version 2.0, January 2004"],
    "mit-grant": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software", f"{MIT_GRANT}, subject to the following conditions:"],
    "mit-0-grant": [f"{MIT_GRANT}."],
    "bsd-grant": [BSD_GRANT, f"{BSD_GRANT} provided that the following conditions are met:", f"{BSD_GRANT}, provided that the following conditions are met:"],
    "isc-grant": [f"{ISC_GRANT.format(word)}, provided that the above copyright notice and this permission notice appear in all copies." for word in ("and", "and/or")],
    "0bsd-grant": [f"{ISC_GRANT.format('and/or')}."],
    "zlib-grant": [
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, "
        "subject to the following restrictions:"
    ],
    "unlicense-grant": ["This is free and unencumbered software released into the public domain."],
    "cc0-title": ["CC0 1.0 Universal"],
    "mpl-2-title": ["Mozilla Public License Version 2.0"],
    "gpl-2-title": ["GNU General Public License Version 2, June 1991"],
    "gpl-3-title": ["GNU General Public License Version 3, 29 June 2007"],
    "lgpl-2-title": ["GNU Lesser General Public License Version 2.1, February 1999"],
    "lgpl-3-title": ["GNU Lesser General Public License Version 3, 29 June 2007"],
    "agpl-3-title": ["GNU Affero General Public License Version 3, 19 November 2007"],
    "reserved": ["All rights reserved."],
}
for short, name in GNU.items():
    SENTENCES[f"{short}-grant"] = [GNU_GRANT.format(name)]
for version in ("2", "2.1", "3"):
    SENTENCES[f"version-{version}"] = [f"{either}version {version} of the License" for either in ("", "either ")]
for short, version in GNU_VERSIONS:
    SENTENCES[f"{short}-{version}-grant"] = [GNU_GRANT.format(f"{GNU[short]} version {version.removesuffix('.0')}")]
# Rules: licence, then the sentences that must follow one another. Longer rules come first.
RULES = [
    *((f"{short}-{version}", [f"{short}-grant", f"version-{version.removesuffix('.0')}"]) for short, version in GNU_VERSIONS),
    *((f"{short}-{version}", [f"{short}-{version}-grant"]) for short, version in GNU_VERSIONS),
    *((name, [name]) for name in NAMES),
    ("Apache-2.0", ["apache-2-copy"]),
    ("Apache-2.0", ["apache-2-title"]),
    ("MIT", ["mit-grant"]),
    ("MIT-0", ["mit-0-grant"]),
    ("BSD", ["bsd-grant"]),
    ("ISC", ["isc-grant"]),
    ("0BSD", ["0bsd-grant"]),
    ("Zlib", ["zlib-grant"]),
    ("Unlicense", ["unlicense-grant"]),
    ("CC0-1.0", ["cc0-title"]),
    ("MPL-2.0", ["mpl-2-title"]),
    ("GPL-2.0", ["gpl-2-title"]),
    ("GPL-3.0", ["gpl-3-title"]),
    ("LGPL-2.1", ["lgpl-2-title"]),
    ("LGPL-3.0", ["lgpl-3-title"]),
    ("AGPL-3.0", ["agpl-3-title"]),
]
# A reservation right before a licence belongs to its copyright line.
RULES = [(name, ["reserved", *rule]) for name, rule in RULES] + RULES + [("proprietary", ["reserved"])]
# What can follow a licence's name within its sentence, and words that turn its meaning round.
FOLLOWING = r"(?:or|and|with|at|as|in|by|for|if|unless|that|which|see|found|included|contained|available)\b"
DENIED = r"\b(?:not|never|longer|nor|\w+n['\u2019]t)"
NAMED = r"(?:licensed|released|distributed|published|available)\s+under\b|subject\s+to\s+the\s+terms\b"
BORDER = regex.compile(rf"\n+|(?<=[.!?;:,)])\s+|\s+(?=\()|\s+[-\u2013\u2014]+\s+|(?<!{DENIED})\s+(?={NAMED})|(?<=\b(?:licen[cs]es?|only|later|clause|mit|bsd|isc|cc0)|\d)\s+(?={FOLLOWING})", regex.I)
OTHER = regex.compile(r"[^a-z0-9]+")


def normal(sentence: str) -> str:
    """Lower-case ASCII words and numbers, single spaces."""
    return OTHER.sub(" ", sentence.lower()).strip()


MORE = " more"


def sentence_tree() -> dict:
    """The known sentences word by word; the key "" holds the identifier of a sentence that ends there.

    Under ``MORE`` is what names a further licence right after another one.
    """

    def add(tree: dict, sentence: str) -> dict:
        for word in normal(sentence).split():
            tree = tree.setdefault(word, {})
        return tree

    tree, names = {}, {}
    for name, wordings in NAMES.items():
        for wording in [*wordings, name]:
            for after in ("", " (the \"License\")", " licenses", " licences"):
                add(names, wording + after)[""] = name
            if wording.startswith("Creative Commons"):  # also a title of its own
                add(tree, wording)[""] = name
        for after in ("only", "or later"):  # as in SPDX identifiers
            add(names, f"{name} {after}")[""] = name
    names |= {"the": names, "a": names, "an": names, "either": names, "both": names, "of": names, "terms": {"of": names}}
    add(tree, "SPDX-License")["identifier"] = names
    tree[MORE] = {"or": names, "and": names}
    for opening in NAMING:
        *first, last = opening.split()
        add(tree, " ".join(first))[last] = names
    for name, wordings in SENTENCES.items():
        for wording in wordings:
            add(tree, wording)[""] = name
    return tree


TREE = sentence_tree()


def sentences_in(text: str) -> list[str]:
    """Identifiers of the known sentences of a text, in order; a sentence may run over clause and line borders."""
    parts = [p.split() for p in map(normal, BORDER.split(text)) if p]
    found, at, named = [], 0, -1
    while at < len(parts):
        further = at == named and parts[at][0] in TREE[MORE]
        node, end, best = TREE[MORE] if further else TREE, at, None
        while end < len(parts):
            for word in parts[end]:
                node = node.get(word)
                if node is None:
                    break
            if node is None:
                break
            end += 1
            if "" in node:
                best = node[""], end
        if best:
            found.append(best[0])
            at = best[1]
            named = at if best[0] in NAMES else -1
        else:
            at += 1
    return found


def licences_in(text: str | None) -> list[str]:
    """Licences whose rule a text fulfils, in order of appearance, each once."""
    found = sentences_in(text) if text else []
    out, at = [], 0
    while at < len(found):
        name, rule = next(((n, r) for n, r in RULES if found[at : at + len(r)] == r), ("", [""]))
        if name and name not in out:
            out.append(name)
        at += len(rule)
    return out


def scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``licences`` (array, empty if none) of every row; null texts have none. Other columns are not carried."""
    kind = docs.schema[id_col].dataType.simpleString()

    def make():
        def work(batch: RecordBatch) -> dict[str, object]:
            return {"id": batch.column(0), "licences": [licences_in(t) for t in batch.column(1).to_pylist()]}

        return work

    return map_batches(docs.select(F.col(id_col), F.col(text_col).cast("string")), make, f"`{id_col}` {kind}, licences array<string>")
