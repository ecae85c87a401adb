"""Signature rules for licenses, in order of priority.

Texts are matched as lower-case words between single blanks, so "CC BY-NC 4.0" reads
"cc by nc 4 0". A rule has a label, a pattern, and two fixed strings that every match
contains: ``stem``, shared by many rules, and ``keyword``. Both are looked for before the
pattern is tried.
"""

from __future__ import annotations

PHRASE, TAG, WORDING, NOTICE, MENTION = range(5)

#: How sure each kind of rule is that the text is under the license.
CONFIDENCE = {PHRASE: 1.0, TAG: 1.0, WORDING: 0.95, NOTICE: 0.9, MENTION: 0.6}

#: Phrases that always count, even inside a longer match.
PHRASES = [
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
]

#: Names that stand before the word "license": label, keyword, pattern of the name.
NAMES = [
    ("0bsd", "zero clause bsd", "(?:the )?zero clause bsd"),
    ("afl-3", "academic free", "academic free"),
    ("apache", "apache", "apache(?: software)?"),
    ("apsl-2", "apple public source", "apple public source"),
    ("artistic", "artistic", "artistic"),
    ("bittorrent", "bittorrent", "bittorrent open source"),
    ("bsd", "bsd", "(?:modified |new |revised |simplified )?bsd(?: style)?"),
    ("bsd-2", "bsd 2 clause", "bsd 2 clause"),
    ("bsd-2", "2 clause bsd", "2 clause bsd"),
    ("bsd-3", "bsd 3 clause", "bsd 3 clause"),
    ("bsd-3", "3 clause bsd", "3 clause bsd"),
    ("bsd-4", "4 clause bsd", "4 clause bsd"),
    ("bsl", "business source", "business source"),
    ("boost", "boost", "boost(?: software)?"),
    ("cecill", "cecill", "cecill(?: [abc])?(?: free software)?"),
    ("cddl", "common development and distribution", "common development and distribution"),
    ("copyleft-next", "copyleft next", "copyleft next"),
    ("cpal", "common public attribution", "common public attribution"),
    ("cpl", "common public", "common public"),
    ("database", "open database", "open database"),
    ("ecl-2", "educational community", "educational community"),
    ("efl", "eiffel forum", "eiffel forum"),
    ("elastic-2", "elastic", "elastic"),
    ("epl", "eclipse public", "eclipse public"),
    ("eupl", "european union public", "european union public"),
    ("expat", "expat", "expat"),
    ("fair", "fair", "fair"),
    ("freetype", "freetype", "freetype(?: project)?"),
    ("historical-permission", "historical permission", "historical permission notice and disclaimer"),
    ("hippocratic", "hippocratic", "hippocratic"),
    ("ibm-pl", "ibm public", "ibm public"),
    ("icu", "icu", "icu"),
    ("isc", "isc", "isc"),
    ("jpeg", "independent jpeg group", "independent jpeg group"),
    ("latex", "latex project public", "latex project public"),
    ("libpng", "libpng", "libpng"),
    ("llama", "llama", "llama (?:[0-9]+ )*community"),
    ("lucent", "lucent public", "lucent public"),
    ("mit", "mit", "mit"),
    ("mit-0", "mit no attribution", "mit no attribution"),
    ("motosoto", "motosoto", "motosoto open source"),
    ("mozilla", "mozilla public", "mozilla public"),
    ("ms-pl", "microsoft public", "microsoft public"),
    ("ms-rl", "microsoft reciprocal", "microsoft reciprocal"),
    ("mulan", "mulan", "mulan permissive software"),
    ("nasa", "nasa open source", "nasa open source(?: agreement)?"),
    ("ncsa", "ncsa", "(?:university of illinois )?ncsa(?: open source)?"),
    ("netscape", "netscape public", "netscape public"),
    ("nokia", "nokia open source", "nokia open source"),
    ("odc-by", "open data commons attribution", "open data commons attribution"),
    ("ofl", "open font", "(?:sil )?open font"),
    ("open-government", "open government", "open government"),
    ("openldap", "openldap public", "openldap public"),
    ("openrail", "responsible ai", "(?:open )?responsible ai"),
    ("openssl", "openssl", "openssl"),
    ("osl-3", "open software", "open software"),
    ("php", "php", "php"),
    ("postgresql", "postgresql", "postgresql"),
    ("python", "python", "python(?: software foundation)?"),
    ("qpl", "q public", "q public"),
    ("realnetworks", "realnetworks public source", "realnetworks public source"),
    ("reciprocal", "reciprocal public", "reciprocal public"),
    ("ruby", "ruby", "ruby"),
    ("sleepycat", "sleepycat", "sleepycat"),
    ("sspl", "server side public", "server side public"),
    ("sun", "sun public", "sun public"),
    ("unlicense", "unlicense", "the unlicense or any equivalent"),
    ("upl", "universal permissive", "universal permissive"),
    ("vim", "vim", "vim"),
    ("w3c", "w3c", "w3c(?: software)?(?: notice and)?"),
    ("watcom", "sybase open watcom public", "sybase open watcom public"),
    ("wtfpl", "do what the fuck you want to public", "do what the fuck you want to public"),
    ("x11", "x11", "x11"),
    ("zlib", "zlib", "zlib(?: libpng)?"),
    ("zope", "zope public", "zope public"),
]

#: Versions of licenses in NAMES that have labels of their own.
VERSIONS = {
    "apache": ["1 1", "2"],
    "artistic": ["1", "2"],
    "bsl": ["1 1"],
    "cddl": ["1", "1 1"],
    "epl": ["1", "2"],
    "eupl": ["1 1", "1 2"],
    "mozilla": ["1 1", "2"],
    "ofl": ["1 1"],
    "python": ["2"],
    "zope": ["2 1"],
}

#: Sentences that only the license's own text has: label, stem, keyword and pattern.
WORDINGS = [
    ("mit", "permission", "free of charge to any person obtaining a copy",
     "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("isc", "permission", "with or without fee is hereby granted",
     "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("bsd", "redistribution", "source and binary forms",
     "redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd-3", "endorse", "endorse or promote products",
     "neither the name of .{1,200} nor the names of its contributors may be used to endorse or promote products"),
    ("apache-2", "licen", "except in compliance with the license",
     "you may not use this file except in compliance with the license"),
    ("gpl", "redistribute", "gnu general public license as published by",
     "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation"),
    ("lgpl", "redistribute", "gnu lesser general public license as published by",
     "you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation"),
    ("agpl", "redistribute", "gnu affero general public license as published by",
     "you can redistribute it and or modify it under the terms of the gnu affero general public license as published by the free software foundation"),
    ("mozilla-2", "licen", "source code form is subject to the terms",
     "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("unlicense", "public domain", "free and unencumbered software",
     "this is free and unencumbered software released into the public domain"),
    ("zlib", "warranty", "provided as is without any express or implied warranty",
     "this software is provided as is without any express or implied warranty in no event will the authors be held liable"),
    ("boost", "permission", "obtaining a copy of the software and accompanying documentation",
     "any person or organization obtaining a copy of the software and accompanying documentation covered by this license"),
    ("epl", "licen", "accompanying program is provided under the terms of this eclipse",
     "the accompanying program is provided under the terms of this eclipse public license"),
    ("public-domain", "public domain", "public domain",
     "(?:dedicated|released|placed|donated) (?:in|into|to) the public domain"),
    ("cc0", "cc0", "cc0", "(?:cc0|creative commons zero)(?: 1 0)?(?: universal)?"),
    ("all-rights-reserved", "all rights reserved", "all rights reserved", "copyright (?:c )?[0-9]{4} .{1,80} all rights reserved"),
]

#: GNU licenses: label, short name, full name, versions.
GNU = [
    ("gpl", "gpl", "general public", ["1", "2", "3"]),
    ("lgpl", "lgpl", "lesser general public", ["2 1", "3"]),
    ("lgpl", "lgpl", "library general public", ["2"]),
    ("agpl", "agpl", "affero general public", ["1", "3"]),
    ("gfdl", "gfdl", "free documentation", ["1 1", "1 2", "1 3"]),
]

#: Creative Commons terms: short and full names, and the versions of all of them.
COMMONS = [
    ("by", "attribution"),
    ("by sa", "attribution sharealike"),
    ("by nd", "attribution noderivatives"),
    ("by nc", "attribution noncommercial"),
    ("by nc sa", "attribution noncommercial sharealike"),
    ("by nc nd", "attribution noncommercial noderivatives"),
]
COMMONS_VERSIONS = ["1 0", "2 0", "2 5", "3 0", "4 0"]

LICENSE = "licen[cs]es?"
UNDER = "(?:under|subject to|governed by) (?:the )?(?:terms of )?(?:the )?"
VERSION = "(?:version |v ?)?"


def _label(*parts: str) -> str:
    return "-".join(p.replace(" ", ".") if p[0].isdigit() else p.replace(" ", "-") for p in parts)


def rules() -> list[dict]:
    """All rules: kind (smaller goes first), label, stem, keyword and pattern."""
    named = [(label, "licen", key, f"{name} {LICENSE}") for label, key, name in NAMES]
    named += [(_label(label, v), "licen", key, f"{name} {LICENSE} {VERSION}{v}(?: 0)?")
              for label, key, name in NAMES for v in VERSIONS.get(label, [])]
    for label, short, full, versions in GNU:
        named.append((label, "licen", full, f"(?:gnu )?{full} {LICENSE}"))
        named.append((label, short, f" {short}", f"(?:gnu )?{short}"))
        for v in versions:
            tail = "(?: 0)?(?: or (?:any )?later(?: version)?| only)?"
            named.append((_label(label, v), "licen", full, f"(?:gnu )?{full} {LICENSE} {VERSION}{v}{tail}"))
            named.append((_label(label, v), short, f" {short}", f"(?:gnu )?{short} ?{VERSION}{v}{tail}"))
    for short, full in COMMONS:
        for v in ["", *COMMONS_VERSIONS]:
            label, tail = _label("cc", *short.split(), *([v] if v else [])), f" {v}" if v else ""
            named.append((label, " cc ", f"cc {short}", f"cc {short}{tail}"))
            named.append((label, "creative commons", "creative commons", f"creative commons {full}{tail and ' (?:international )?' + v}"))
    found = [(PHRASE, label, words.split()[0], words, words) for label, words in PHRASES]
    found += [(TAG, label, "licen", "identifier", f"(?:spdx )?{LICENSE} identifier {pattern.replace(f' {LICENSE}', '')}")
              for label, _, _, pattern in named]
    found += [(WORDING, *rule) for rule in WORDINGS]
    found += [(NOTICE, label, stem, key, UNDER + pattern) for label, stem, key, pattern in named]
    found += [(MENTION, *rule) for rule in named]
    return [dict(zip(("kind", "label", "stem", "keyword", "pattern"), rule)) for rule in found]
