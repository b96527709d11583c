"""Find licences by the sentences of their notices.

A text's sentences are normalised and looked up among known licence sentences; each known one gives an
identifier. Licence rules are then matched, in order, against the sequence of identifiers, longer
notices before short references, and a rule uses up the identifiers that it matches. A reference such as "licensed
under the MIT License" or an SPDX line also counts inside a sentence; the first one of a sentence does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Known licence sentences, normalised (lower case, words only, versions apart), and their identifiers.
SENTENCES = {
    "released under the mit license": "MitRef",
    "licensed under the mit license": "MitRef",
    "this project is licensed under the mit license": "MitRef",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction": "MitGrant",
    "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software": "MitNotice",
    "the software is provided as is without warranty of any kind express or implied": "AsIs",
    "licensed under the apache license version": "ApacheRef",
    "you may not use this file except in compliance with the license": "ApacheUse",
    "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis": "ApacheAsIs",
    "this work is licensed under the gnu general public license version": "GplRef",
    "licensed under the gnu general public license version": "GplRef",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license": "GplGrant",
    "you can redistribute it and or modify it under the terms of the gnu general public license": "GplGrant",
    "you can redistribute it and or modify it under the terms and conditions of the gnu general public license": "GplGrant",
    "you can redistribute it and or modify it under the terms of the gnu lesser general public license": "LgplGrant",
    "you can redistribute it and or modify it under the terms of the gnu library general public license": "LgplGrant",
    "you can redistribute it and or modify it under the terms of the gnu affero general public license": "AgplGrant",
    "this program is distributed in the hope that it will be useful but without any warranty": "GplHope",
    "this library is distributed in the hope that it will be useful but without any warranty": "GplHope",
    "licensed under the gnu lesser general public license version": "LgplRef",
    "licensed under the gnu affero general public license version": "AgplRef",
    "this source code form is subject to the terms of the mozilla public license": "MplGrant",
    "the contents of this file are subject to the mozilla public license version": "MplGrant",
    "licensed under the mozilla public license version": "MplRef",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that": "IscGrant",
    "permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted provided that": "IscGrant",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted": "ZeroBsdGrant",
    "licensed under the isc license": "IscRef",
    "permission is granted to anyone to use this software for any purpose including commercial applications and to alter it and redistribute it freely": "ZlibGrant",
    "distributed under the boost software license version": "BoostRef",
    "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this license": "BoostGrant",
    "this program and the accompanying materials are made available under the terms of the eclipse public license": "EplGrant",
    "this is free and unencumbered software released into the public domain": "Unlicense",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met": "BsdGrant",
    "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer": "BsdSource",
    "redistributions in binary form must reproduce the above copyright notice": "BsdBinary",
    "neither the name of": "BsdEndorse",
    "licensed under cc by": "CcByRef",
    "licensed under cc by sa": "CcBySaRef",
    "licensed under cc by nc": "CcByNcRef",
    "licensed under cc by nc sa": "CcByNcSaRef",
    "licensed under cc by nd": "CcByNdRef",
    "this work is licensed under a creative commons attribution license": "CcByRef",
}
# Names that a reference such as "licensed under the ..." gives, normalised likewise; # stands for the number in the name.
NAMES = {
    "mit": "MitRef", "apache": "ApacheRef", "apache software": "ApacheRef", "isc": "IscRef",
    "gpl": "GplRef", "gplv": "GplRef", "gnu gpl": "GplRef", "gnu gplv": "GplRef", "gnu general public": "GplRef",
    "lgpl": "LgplRef", "lgplv": "LgplRef", "gnu lgpl": "LgplRef", "gnu lesser general public": "LgplRef",
    "agpl": "AgplRef", "agplv": "AgplRef", "gnu agpl": "AgplRef", "gnu affero general public": "AgplRef",
    "mpl": "MplRef", "mozilla public": "MplRef", "epl": "EplRef", "eclipse public": "EplRef",
    "bsl": "BoostRef", "boost software": "BoostRef", "zlib": "ZlibRef", "unlicense": "Unlicense",
    "bsd": "BsdRef", "bsd clause": "Bsd#Ref", "clause bsd": "Bsd#Ref", "cc zero": "Cc0Ref",
    "cc by": "CcByRef", "cc by sa": "CcBySaRef", "cc by nc": "CcByNcRef", "cc by nc sa": "CcByNcSaRef", "cc by nd": "CcByNdRef",
    "creative commons attribution": "CcByRef", "creative commons attribution sharealike": "CcBySaRef",
    "creative commons attribution share alike": "CcBySaRef", "creative commons attribution noncommercial": "CcByNcRef",
    "creative commons attribution non commercial": "CcByNcRef",
}
# What comes before the name, anywhere in a sentence; "not licensed under" gives no licence.
REFERENCE = (r"(?:(?<!not )\b(?:licensed|released|distributed|available|published|provided|covered)"
             r" under(?: the| an?)?(?: terms(?: and conditions)? of(?: the| an?)?)?|\bspdx license identifier)")
# Licences by their sequence of identifiers; the first rule that fits comes first.
RULES = [
    ("BSD-3-Clause", ["BsdGrant", "BsdSource", "BsdBinary", "BsdEndorse"]),
    ("BSD-2-Clause", ["BsdGrant", "BsdSource", "BsdBinary"]),
    ("MIT", ["MitRef", "MitGrant", "MitNotice", "AsIs"]),
    ("MIT", ["MitGrant", "MitNotice", "AsIs"]),
    ("Apache", ["ApacheRef", "ApacheUse", "ApacheAsIs"]),
    ("GPL", ["GplGrant", "GplHope"]),
    ("LGPL", ["LgplGrant", "GplHope"]),
    ("AGPL", ["AgplGrant", "GplHope"]),
    ("MIT", ["MitGrant"]),
    ("MIT", ["MitRef"]),
    ("Apache", ["ApacheRef"]),
    ("GPL", ["GplGrant"]),
    ("GPL", ["GplRef"]),
    ("LGPL", ["LgplGrant"]),
    ("LGPL", ["LgplRef"]),
    ("AGPL", ["AgplGrant"]),
    ("AGPL", ["AgplRef"]),
    ("MPL", ["MplGrant"]),
    ("MPL", ["MplRef"]),
    ("ISC", ["IscGrant"]),
    ("ISC", ["IscRef"]),
    ("0BSD", ["ZeroBsdGrant"]),
    ("Zlib", ["ZlibGrant"]),
    ("BSL", ["BoostRef"]),
    ("BSL", ["BoostGrant"]),
    ("EPL", ["EplGrant"]),
    ("Unlicense", ["Unlicense"]),
    ("CC-BY-NC-SA", ["CcByNcSaRef"]),
    ("CC-BY-NC", ["CcByNcRef"]),
    ("CC-BY-SA", ["CcBySaRef"]),
    ("CC-BY-ND", ["CcByNdRef"]),
    ("CC-BY", ["CcByRef"]),
    ("CC0", ["Cc0Ref"]),
    ("EPL", ["EplRef"]),
    ("Zlib", ["ZlibRef"]),
    ("BSD-3-Clause", ["Bsd3Ref"]),
    ("BSD-2-Clause", ["Bsd2Ref"]),
    ("BSD", ["BsdRef"]),
]
# Every known sentence or reference has one of these words.
TRIGGER = r"(?i)licen[sc]e|permi(t|ssion)|redistribut|warranty|copyright|public\P{L}+domain|neither\P{L}+the\P{L}+name|\bcc\P{L}by\b|gpl"
# So many first words tell where a known sentence begins.
FIRST_WORDS = 5
_VERSION = r"[0-9]+(?:\.[0-9]+)*"


def sentences(text: Column, known: dict[str, str]) -> Column:
    """A text's sentences, also where a notice is wrapped over several lines.

    A sentence ends at a full stop or the like before white space and at an empty line. It ends at a colon,
    a semicolon or a line end only if a known sentence begins there, as notices have those inside too. The
    stop of "v. 2.0" ends none.
    """
    beginnings = "|".join(sorted({r"\P{L}+".join(k.split(" ")[:FIRST_WORDS]) for k in known}))
    return F.split(text, r"(?i)(?<=[.!?])(?<!\bv\.)\s+|\n\s*\n|(?:(?<=[:;])\s+|\n)(?=\P{L}*(?:" + beginnings + r")\b)")


def normalised(sentence: Column) -> Column:
    """Lower case, words only: versions, marks and repeated spaces go."""
    words = F.regexp_replace(F.regexp_replace(F.lower(sentence), _VERSION, " "), r"[^\p{L}]+", " ")
    return F.trim(words)


def referred(sentence: Column) -> Column:
    """The licence that a sentence refers to by its name, as ``identifier=version``; NULL if there is none."""
    sentence = F.regexp_replace(sentence, r"(?i)\bcc0\b", "cc zero")  # that number is no version
    names = "|".join(sorted(NAMES, key=len, reverse=True))
    name = F.regexp_extract(normalised(sentence), rf"{REFERENCE} ({names})\b", 1)
    # The version follows the reference; a longer number is a year.
    version = F.regexp_extract(sentence, r"(?i)(?:\bunder|identifier)\b\D*?([0-9]{1,2}(?:\.[0-9]+)*)(?![0-9])", 1)
    mark = F.element_at(F.create_map(*[F.lit(x) for pair in NAMES.items() for x in pair]), F.nullif(name, F.lit("")))
    return F.when(mark.contains("#"), F.concat(F.replace(mark, F.lit("#"), version), F.lit("="))).otherwise(
        F.concat(mark, F.lit("="), version))


def find_licences(docs: DataFrame, known: dict[str, str] | None = None,
                  rules: list[tuple[str, list[str]]] | None = None) -> DataFrame:
    """The licences that each text names.

    Returns one row per input row: ``doc_id``, ``licences`` (distinct names, with the version that the
    notice gives, as in ``GPL 3``), ``sentence_ids`` (in text order) and ``unmatched`` (how many identifiers
    no rule used). Null and empty texts have none; other columns are ignored.
    """
    known, rules = known or SENTENCES, rules or RULES
    # A sentence may go on after what is known of it, so the longest known beginning counts.
    table = F.array(*[F.struct(F.lit(k).alias("words"), F.lit(known[k]).alias("id"))
                      for k in sorted(known, key=len, reverse=True)])

    def recognised(sentence: Column) -> Column:
        words = F.concat(normalised(sentence), F.lit(" "))
        mark = F.get(F.filter(table, lambda k: words.startswith(F.concat(k["words"], F.lit(" ")))), 0)["id"]
        return F.coalesce(F.concat(mark, F.lit("="), F.regexp_extract(sentence, _VERSION, 0)), referred(sentence))
    triggered = F.filter(sentences(F.col("text"), known), lambda s: s.rlike(TRIGGER))
    marks = F.when(F.col("text").rlike(TRIGGER), F.filter(F.transform(triggered, recognised), lambda x: x.isNotNull()))
    found = docs.select("doc_id", F.coalesce(marks, F.array().cast("array<string>")).alias("marks"))
    return (found.withColumn("state", _matched(F.col("marks"), rules))
            .select("doc_id", F.array_distinct("state.licences").alias("licences"),
                    F.transform("marks", lambda m: F.substring_index(m, "=", 1)).alias("sentence_ids"),
                    F.size(F.filter(F.split("state.left", " "), lambda x: x != "")).cast("long").alias("unmatched")))


def _matched(marks: Column, rules: list[tuple[str, list[str]]]) -> Column:
    """Let each rule in turn cut its identifiers from the sequence, and name the licence for each place."""
    patterns = F.array(*[F.struct(
        F.lit(name + " ").alias("name"),
        F.lit("(?<= )" + " ".join(f"{i}=([0-9.]*)" if k == 0 else f"{i}=[0-9.]*" for k, i in enumerate(ids)) + " ")
        .alias("pattern")) for name, ids in rules])

    def apply(state: Column, rule: Column) -> Column:
        versions = F.regexp_extract_all(state["left"], rule["pattern"], F.lit(1))
        return F.struct(
            F.regexp_replace(state["left"], rule["pattern"], F.lit("")).alias("left"),
            F.concat(state["licences"], F.transform(versions, lambda v: F.trim(F.concat(rule["name"], v)))).alias("licences"))
    # The sequence as text, such as " ApacheRef=2.0 ApacheUse= ".
    start = F.struct(F.concat(F.lit(" "), F.array_join(marks, " "), F.lit(" ")).alias("left"),
                     F.array().cast("array<string>").alias("licences"))
    return F.when(F.size(marks) > 0, F.aggregate(patterns, start, apply)).otherwise(start)
