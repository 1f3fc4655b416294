"""Finding licences in texts by their sentences.

Licence notices are worded alike everywhere but for case, spacing and
punctuation. Texts are cut into sentences, sentences normalised and looked up
among the known ones. Notices are wrapped over lines, and titles and short
notices end without a stop, so a known sentence may begin and end at any line's
end and run over others. What remains of a text is a short row of sentence names
in order, and a licence rule is such a row as well: the rule holds where its
names follow each other.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Names of known sentences, and their wording once normalised.
SENTENCES = {
    "apache-licensed": "licensed under the apache license version 2 0",
    "apache-header": "licensed under the apache license version 2 0 the license",
    "apache-compliance": "you may not use this file except in compliance with the license",
    "apache-copy": "you may obtain a copy of the license at http www apache org licenses license 2 0",
    "apache-copy-at": "you may obtain a copy of the license at",
    "apache-address": "http www apache org licenses license 2 0",
    "apache-secure-address": "https www apache org licenses license 2 0",
    "mit-released": "released under the mit license",
    "mit-licensed": "licensed under the mit license",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction",
    "mit-whole-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions",
    "gpl3-work": "this work is licensed under the gnu general public license version 3",
    "gpl3-licensed": "licensed under the gnu general public license version 3",
    "gpl-free": "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation",
    "gpl-program": "this program is free software",
    "gpl-terms": "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation",
    "gpl-terms-3": "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation version 3",
    "gpl-terms-3-or-later": "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 3 of the license or at your option any later version",
    "gpl-3-or-later": "either version 3 of the license or at your option any later version",
    "bsd-redistribution": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "bsd-no-endorsement": "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    "cc-by-nc-4": "licensed under cc by nc 4 0",
    "cc-by-4": "licensed under cc by 4 0",
    "cc-by-sa-4": "licensed under cc by sa 4 0",
    "cc0-waived": "to the extent possible under law the author has waived all copyright and related or neighboring rights to this work",
    "mpl-subject": "this source code form is subject to the terms of the mozilla public license v",
    "isc-grant": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "isc-older-grant": "permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "all-rights": "all rights reserved",
}
#: Licences and the sentences that show them, in order; several rules may name one licence.
RULES = [
    ("Apache-2.0", ["apache-licensed"]),
    ("Apache-2.0", ["apache-header"]),
    ("Apache-2.0", ["apache-compliance", "apache-copy"]),
    ("Apache-2.0", ["apache-copy-at", "apache-address"]),
    ("Apache-2.0", ["apache-copy-at", "apache-secure-address"]),
    ("MIT", ["mit-released"]),
    ("MIT", ["mit-licensed"]),
    ("MIT", ["mit-grant"]),
    ("MIT", ["mit-whole-grant"]),
    ("GPL-3.0", ["gpl3-work"]),
    ("GPL-3.0", ["gpl3-licensed"]),
    ("GPL-3.0", ["gpl-terms-3"]),
    ("GPL-3.0-or-later", ["gpl-free", "gpl-3-or-later"]),
    ("GPL-3.0-or-later", ["gpl-terms", "gpl-3-or-later"]),
    ("GPL-3.0-or-later", ["gpl-terms-3-or-later"]),
    ("BSD-2-Clause", ["bsd-redistribution"]),
    ("BSD-3-Clause", ["bsd-redistribution", "bsd-no-endorsement"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-4"]),
    ("CC-BY-4.0", ["cc-by-4"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-4"]),
    ("CC0-1.0", ["cc0-waived"]),
    ("MPL-2.0", ["mpl-subject"]),
    ("ISC", ["isc-grant"]),
    ("ISC", ["isc-older-grant"]),
    ("all rights reserved", ["all-rights"]),
]
#: Other licences of the GNU family, whose notices differ in the name and the version only.
GNU = [("GPL", "general", "2.0"), ("LGPL", "lesser general", "2.1"), ("LGPL", "lesser general", "3.0"), ("AGPL", "affero general", "3.0")]


def _add_gnu(short: str, name: str, version: str) -> None:
    """Known sentences and rules for one notice, which a semicolon or a comma may divide before its version."""
    number = version.removesuffix(".0")
    terms = f"you can redistribute it and or modify it under the terms of the gnu {name} public license as published by the free software foundation"
    later = f"either version {number.replace('.', ' ')} of the license or at your option any later version"
    parts = {f"{short.lower()}-terms": terms, f"gpl-{number}-or-later": later, f"{short.lower()}-terms-{number}-or-later": f"{terms} {later}"}
    SENTENCES.update(parts)
    first, second, whole = parts
    RULES.extend([(f"{short}-{version}-or-later", [first, second]), (f"{short}-{version}-or-later", [whole])])


for _notice in GNU:
    _add_gnu(*_notice)
#: A line that names licences by their identifiers, joined by AND and OR; what follows WITH is an exception.
IDENTIFIERS = r"SPDX-License-Identifier:([^\r\n]*)"
#: Each known sentence holds one of these, so that most texts need no closer look.
MARKS = ["licen", "permi", "rights", "free software"]
#: Sentences end at a line without words, or at a stop, semicolon or colon before white space.
BORDER = r"\n(?:[^\p{L}\p{N}\n]*+\n)+|(?<=[.;:!?])\s+"
#: Known sentences between ends of lines in normalised text, wrapped anywhere.
KNOWN = "(?m)^ ?(" + "|".join(w.replace(" ", "[ \n]++") for w in sorted(SENTENCES.values(), key=len, reverse=True)) + ") ?$"


def normalised(sentence: Column) -> Column:
    """Lower case, with everything but letters, digits and line ends read as single spaces."""
    return F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}\n]++", " ")


def license_scan(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The licences each text names.

    Returns a row per row of ``docs``: ``id``, ``sentences`` (known licence
    sentences in text order, each with the number of its place in the text;
    short notices on lines of their own without stops share one) and
    ``licenses`` (sorted, without repeats, with those of SPDX lines). Of two rules for the same sentences
    the longer one holds. Null texts and texts without licence sentences have
    empty lists. Other columns of ``docs`` are not looked at.
    """
    texts = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text"))
    wordings = F.array(*[F.lit(w) for w in SENTENCES.values()])
    names = F.map_from_arrays(wordings, F.array(*[F.lit(n) for n in SENTENCES]))
    marked = lambda s: reduce(or_, [F.contains(F.lower(s), F.lit(m)) for m in MARKS])
    cut = F.transform(F.when(marked(F.col("text")), F.split("text", BORDER)), lambda s, i: F.struct(i.alias("place"), s.alias("own")))
    found_in = lambda s: F.regexp_extract_all(normalised(s["own"]), F.lit(KNOWN), F.lit(1))
    name = lambda wording: F.try_element_at(names, F.regexp_replace(wording, r"\s+", " "))
    read = F.transform(
        F.filter(cut, lambda s: marked(s["own"])),
        lambda s: F.transform(found_in(s), lambda w: F.struct(s["place"].alias("place"), name(w).alias("name"))),
    )
    known = F.coalesce(F.flatten(read), F.array().cast("array<struct<place:int,name:string>>"))
    lines = F.when(F.contains("text", F.lit("SPDX-")), F.regexp_extract_all("text", F.lit(IDENTIFIERS), F.lit(1)))
    plain = F.regexp_replace(F.array_join(lines, " "), r"\bWITH\s+\S+|\b(?:AND|OR)\b", " ")
    named = F.coalesce(F.regexp_extract_all(plain, F.lit("([A-Za-z0-9][A-Za-z0-9.+-]*)"), F.lit(1)), F.array().cast("array<string>"))
    rows = texts.select("id", known.alias("sentences"), named.alias("named"))
    row = F.concat(F.lit(" "), F.array_join(F.transform("sentences", lambda s: s["name"]), "  "), F.lit(" "))
    found = []
    for license_, rule in RULES:
        needle = lambda names: F.lit("".join(f" {n} " for n in names))
        holds = F.contains(F.col("row"), needle(rule))
        for other, longer in RULES:
            if other != license_ and len(longer) > len(rule) and longer[: len(rule)] == rule:
                holds = holds & ~F.contains(F.col("row"), needle(longer))
        found.append(F.when(holds, F.lit(license_)))
    rows = rows.withColumn("row", row)
    return rows.select("id", "sentences", F.array_sort(F.array_union(F.array_compact(F.array(*found)), F.col("named"))).alias("licenses"))
