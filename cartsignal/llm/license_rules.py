"""Signatures of licences: hand-written patterns over lower-case words with one space between them."""

from __future__ import annotations

import re

# Licence label, how its name can begin after any "gnu" or the like, and a pattern of the words that
# name it. A text without any of these beginnings isn't searched for the name. Versions are written "2 0".
NAMES = [
    ("mit", "mit|expat|x11", r"(?:mit|expat|x11)"),
    ("mit-0", "mit", r"mit (?:no attribution|0)"),
    ("isc", "isc", r"isc"),
    ("0bsd", "0bsd|zero clause bsd|bsd zero clause", r"(?:0bsd|zero clause bsd|bsd zero clause)"),
    ("bsd-2-clause", "bsd 2 clause|2 clause bsd|two clause bsd|simplified bsd|freebsd", r"(?:bsd 2 clause|2 clause bsd|two clause bsd|simplified bsd|freebsd)"),
    ("bsd-3-clause", "bsd 3 clause|3 clause bsd|three clause bsd|new bsd|modified bsd|revised bsd", r"(?:bsd 3 clause|3 clause bsd|three clause bsd|new bsd|modified bsd|revised bsd)"),
    ("bsd-4-clause", "bsd 4 clause|4 clause bsd|four clause bsd|original bsd", r"(?:bsd 4 clause|4 clause bsd|four clause bsd|original bsd)"),
    ("bsd", "bsd|berkeley software distribution", r"(?:bsd|berkeley software distribution)"),
    ("apache-1.1", "apache", r"apache(?: software)?(?: license)?(?: version)? 1 1"),
    ("apache-2.0", "apache", r"apache(?: software)?(?: license)?(?: version)? 2(?: 0)?"),
    ("apache", "apache", r"apache(?: software)?"),
    ("gpl-1.0", "gpl|general public license", r"(?:gnu )?(?:gpl|general public license)(?: version| v)? ?v?1(?: 0)?"),
    ("gpl-2.0", "gpl|general public license", r"(?:gnu )?(?:gpl|general public license)(?: version| v)? ?v?2(?: 0)?"),
    ("gpl-3.0", "gpl|general public license", r"(?:gnu )?(?:gpl|general public license)(?: version| v)? ?v?3(?: 0)?"),
    ("gpl", "gpl|general public", r"(?:gnu )?(?:gpl|general public)"),
    ("lgpl-2.0", "lgpl|library general public license", r"(?:gnu )?(?:lgpl|library general public license)(?: version| v)? ?v?2(?: 0)?"),
    ("lgpl-2.1", "lgpl|lesser general public license", r"(?:gnu )?(?:lgpl|lesser general public license)(?: version| v)? ?v?2 1"),
    ("lgpl-3.0", "lgpl|lesser general public license", r"(?:gnu )?(?:lgpl|lesser general public license)(?: version| v)? ?v?3(?: 0)?"),
    ("lgpl", "lgpl|lesser general public|library general public", r"(?:gnu )?(?:lgpl|lesser general public|library general public)"),
    ("agpl-3.0", "agpl|affero general public license", r"(?:gnu )?(?:agpl|affero general public license)(?: version| v)? ?v?3(?: 0)?"),
    ("agpl", "agpl|affero general public", r"(?:gnu )?(?:agpl|affero general public)"),
    ("gfdl", "gfdl|free documentation", r"(?:gnu )?(?:gfdl|free documentation)"),
    ("mpl-1.1", "mpl|mozilla public license", r"(?:mpl|mozilla public license)(?: version)? 1 1"),
    ("mpl-2.0", "mpl|mozilla public license", r"(?:mpl|mozilla public license)(?: version)? 2(?: 0)?"),
    ("mpl", "mpl|mozilla public", r"(?:mpl|mozilla public)"),
    ("epl-1.0", "epl|eclipse public license", r"(?:epl|eclipse public license)(?: version| v)? ?1(?: 0)?"),
    ("epl-2.0", "epl|eclipse public license", r"(?:epl|eclipse public license)(?: version| v)? ?2(?: 0)?"),
    ("epl", "epl|eclipse public", r"(?:epl|eclipse public)"),
    ("cddl", "cddl|common development and distribution", r"(?:cddl|common development and distribution)"),
    ("cpl", "cpl|common public", r"(?:cpl|common public)"),
    ("eupl", "eupl|european union public", r"(?:eupl|european union public)"),
    ("ms-pl", "ms pl|microsoft public", r"(?:ms pl|microsoft public)"),
    ("ms-rl", "ms rl|microsoft reciprocal", r"(?:ms rl|microsoft reciprocal)"),
    ("artistic-1.0", "artistic", r"artistic(?: license)? 1(?: 0)?"),
    ("artistic-2.0", "artistic", r"artistic(?: license)? 2(?: 0)?"),
    ("artistic", "artistic", r"(?:perl )?artistic"),
    ("bsl-1.0", "boost", r"boost(?: software)?(?: license)?(?: 1 0)?"),
    ("busl-1.1", "busl|business source", r"(?:busl|business source)(?: license)?(?: 1 1)?"),
    ("sspl-1.0", "sspl|server side public", r"(?:sspl|server side public)(?: license)?(?: v?1)?"),
    ("elastic-2.0", "elastic", r"elastic(?: license)?(?: 2 0)?"),
    ("polyform-noncommercial", "polyform noncommercial", r"polyform noncommercial"),
    ("zlib", "zlib|libpng", r"(?:zlib(?: libpng)?|libpng)"),
    ("openssl", "openssl|ssleay", r"(?:openssl|ssleay)"),
    ("php", "php", r"php"),
    ("psf-2.0", "psf|python software foundation", r"(?:psf|python software foundation)"),
    ("ruby", "ruby", r"ruby"),
    ("postgresql", "postgresql", r"postgresql"),
    ("ncsa", "ncsa|university of illinois", r"(?:ncsa|university of illinois)"),
    ("ofl-1.1", "ofl|sil open font", r"(?:ofl|sil open font)(?: license)?(?: 1 1)?"),
    ("odbl", "odbl|open database", r"(?:odbl|open database)"),
    ("odc-by", "odc by|open data commons attribution", r"(?:odc by|open data commons attribution)"),
    ("cdla-permissive", "cdla permissive|community data license agreement permissive", r"(?:cdla permissive|community data license agreement permissive)"),
    ("openrail", "open", r"(?:bigscience |creativeml )?open ?rail(?: m)?"),
    ("wtfpl", "wtfpl|do what the fuck you want to public", r"(?:wtfpl|do what the fuck you want to public)"),
    ("unlicense", "unlicense", r"unlicense"),
    ("public-domain", "public domain", r"public domain"),
    ("proprietary", "proprietary|commercial", r"(?:proprietary|commercial)"),
]

# Creative Commons: the same wording for every set of terms and every version.
CC_TERMS = ["by", "by sa", "by nd", "by nc", "by nc sa", "by nc nd"]
CC_WORDS = {"by": "attribution", "sa": "share ?alike", "nd": "no ?deriv(?:atives|s)", "nc": "non ?commercial"}
CC_VERSIONS = ["1 0", "2 0", "2 5", "3 0", "4 0"]

# Words that can stand between two names in a list of licences.
_LISTED = "|".join(sorted({word for _, beginnings, _ in NAMES for word in beginnings.replace("|", " ").split()} - {"and"}))
_LISTED = rf"(?:(?:{_LISTED}|cc|cc0|by|sa|gnu|[0-9]{{1,2}}|v[0-9]|clause|licen[sc]e|version|only|later|the) ){{1,12}}?"

# What comes before a licence's name. IS follows the name of a metadata field, as in "license: mit".
_FIELD = r"(?:spdx license identifier(?: IS)?|licen[sc]es?(?: (?:expression|identifier|type|name|id))? IS(?: (?:type|name|id))?)"
_GRANT = r"(?:(?:re)?licen[sc]ed(?: to you)?|released|distributed|published|available|provided|redistributed) under (?:the |an? )?(?:terms of (?:the )?)?"
_VERSION = r"(?<=licen[sc]e (?:version |v )?v?[0-9]{1,2}(?: [0-9]{1,2})?)"
_NO_LICENCE = r"(?! (?:plates?|numbers?|holders?|exams?|tests?|photos?))"

#: The text up to another name in a list of licences; ALSO goes before that name.
LIST = rf"(?:(?<= )(?:{_FIELD} |{_GRANT})|(?!^)\G){_LISTED}(?:or|and) (?:the )?"

# How a text speaks of a licence; {} is its name. The first number ranks detections that overlap
# in part: a machine-readable tag says more than a grant, and a grant more than a mention.
WORDINGS = [
    (4, 1.0, "licen", _FIELD + " {}"),
    (3, 0.9, "under", _GRANT + "{}(?: licen[sc]e)?"),
    (3, 0.9, "licen", r"(?:re)?licen[sc]ed (?:to you )?(?:with|by) (?:the |an? )?(?:terms of (?:the )?)?{}(?: licen[sc]e)?"),
    (3, 0.9, "ALSO", "ALSO {}(?: licen[sc]e)?"),
    (2, 0.6, "licen", f"{{}}(?:{_VERSION}| licen[sc]es?{_NO_LICENCE}|(?= (?:or|and) {_LISTED}licen[sc]es ))"),
]


# Sentences of licences' own texts and notices, which often don't name the licence. Each is its own
# keyword. Of two that begin at the same word, the longer one counts.
TEXTS = [
    ("mit", "permission is hereby granted free of charge"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("mit", "to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software"),
    ("mit", "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software"),
    ("ncsa", "to deal with the software without restriction including without limitation the rights to use"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies"),
    ("isc", "permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies"),
    ("0bsd", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("hpnd", "permission to use copy modify and distribute this software and its documentation for any purpose"),
    ("hpnd", "permission to use copy modify distribute and sell this software and its documentation for any purpose"),
    ("postgresql", "permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted"),
    ("bsd", "redistribution and use in source and binary forms"),
    ("bsd", "redistributions of source code must retain the above copyright notice"),
    ("bsd", "redistributions in binary form must reproduce the above copyright notice"),
    ("bsd-3-clause", "may be used to endorse or promote products derived from this software without specific prior written permission"),
    ("bsd-4-clause", "all advertising materials mentioning features or use of this software must display the following acknowledgement"),
    ("zlib", "in no event will the authors be held liable for any damages arising from the use of this software"),
    ("zlib", "permission is granted to anyone to use this software for any purpose including commercial applications and to alter it and redistribute it freely"),
    ("zlib", "the origin of this software must not be misrepresented"),
    ("zlib", "altered source versions must be plainly marked as such"),
    ("apache-2.0", "you may not use this file except in compliance with the license"),
    ("apache-2.0", "software distributed under the license is distributed on an as is basis"),
    ("apache-2.0", "each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable copyright license"),
    ("apache", "this product includes software developed by the apache software foundation"),
    ("gpl", "under the terms of the gnu general public license as published by the free software foundation"),
    ("gpl-2.0", "under the terms of the gnu general public license as published by the free software foundation either version 2 of the license"),
    ("gpl-2.0", "under the terms of the gnu general public license version 2 as published by the free software foundation"),
    ("gpl-3.0", "under the terms of the gnu general public license as published by the free software foundation either version 3 of the license"),
    ("gpl-3.0", "under the terms of the gnu general public license version 3 as published by the free software foundation"),
    ("gpl-2.0", "the licenses for most software are designed to take away your freedom to share and change it"),
    ("gpl-3.0", "the gnu general public license is a free copyleft license for software and other kinds of works"),
    ("lgpl", "under the terms of the gnu lesser general public license as published by the free software foundation"),
    ("lgpl-2.0", "under the terms of the gnu library general public license as published by the free software foundation either version 2 of the license"),
    ("lgpl-2.1", "under the terms of the gnu lesser general public license as published by the free software foundation either version 2 1 of the license"),
    ("lgpl-3.0", "under the terms of the gnu lesser general public license as published by the free software foundation either version 3 of the license"),
    ("lgpl-3.0", "this version of the gnu lesser general public license incorporates the terms and conditions of version 3 of the gnu general public license"),
    ("agpl", "under the terms of the gnu affero general public license as published by the free software foundation"),
    ("agpl-3.0", "under the terms of the gnu affero general public license as published by the free software foundation either version 3 of the license"),
    ("agpl-3.0", "your modified version must prominently offer all users interacting with it remotely through a computer network"),
    ("gfdl", "permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license"),
    ("fsfap", "copying and distribution of this file with or without modification are permitted in any medium without royalty"),
    ("mpl-1.1", "the contents of this file are subject to the mozilla public license version 1 1"),
    ("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("mpl-2.0", "if a copy of the mpl was not distributed with this file"),
    ("epl-1.0", "made available under the terms of the eclipse public license v1 0"),
    ("epl-2.0", "made available under the terms of the eclipse public license 2 0"),
    ("epl-2.0", "made available under the terms of the eclipse public license v 2 0"),
    ("epl", "the accompanying program is provided under the terms of this eclipse public license"),
    ("cpl", "the accompanying program is provided under the terms of this common public license"),
    ("cddl", "the contents of this file are subject to the terms of the common development and distribution license"),
    ("eupl", "you may not use this work except in compliance with the licence"),
    ("ms-pl", "this license governs use of the accompanying software"),
    ("artistic-1.0", "the intent of this document is to state the conditions under which a package may be copied"),
    ("artistic-2.0", "this license establishes the terms under which a given free software package may be copied"),
    ("artistic", "under the same terms as perl itself"),
    ("bsl-1.0", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this license"),
    ("busl-1.1", "the licensor hereby grants you the right to copy modify create derivative works redistribute and make non production use of the licensed work"),
    ("sspl-1.0", "if you make the functionality of the program or a modified version available to third parties as a service"),
    ("elastic-2.0", "you may not provide the software to third parties as a hosted or managed service"),
    ("openssl", "this product includes software developed by the openssl project"),
    ("php", "this product includes php software freely available from"),
    ("psf-2.0", "this license agreement is between the python software foundation"),
    ("ofl-1.1", "permission is hereby granted free of charge to any person obtaining a copy of the font software"),
    ("ofl-1.1", "this font software is licensed under the sil open font license"),
    ("odbl", "this database is made available under the open database license"),
    ("wtfpl", "everyone is permitted to copy and distribute verbatim or modified copies of this license document and changing it is allowed as long as the name is changed"),
    ("wtfpl", "you just do what the fuck you want to"),
    ("beerware", "as long as you retain this notice you can do whatever you want with this stuff"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
    ("unlicense", "anyone is free to copy modify publish use compile sell or distribute this software"),
    ("public-domain", "released into the public domain"),
    ("public-domain", "released to the public domain"),
    ("public-domain", "placed in the public domain"),
    ("public-domain", "dedicated to the public domain"),
    ("public-domain", "is in the public domain"),
    ("public-domain", "are in the public domain"),
    ("cc0-1.0", "has waived all copyright and related or neighboring rights to"),
    ("proprietary", "unauthorized copying of this file via any medium is strictly prohibited"),
    ("proprietary", "is the confidential and proprietary information of"),
]


def names() -> list[tuple[str, list[str], str]]:
    """(label, beginnings, pattern) of every licence's name."""
    found = [(label, [f" {b}" for b in beginnings.split("|")], name) for label, beginnings, name in NAMES]
    for terms in CC_TERMS:
        spelled = " ".join(CC_WORDS[t] for t in terms.split())
        cc = rf"(?:cc {terms}|creative commons {spelled}|creative commons {terms})"
        beginnings = [f" cc {terms}", " creative commons attribution", f" creative commons {terms}"]
        found += [(f"cc-{terms} {v}".replace(" ", "-", terms.count(" ") + 1).replace(" ", "."), beginnings, rf"{cc} {v}") for v in CC_VERSIONS]
        found.append((f"cc-{terms}".replace(" ", "-"), beginnings, cc))
    return found + [("cc0-1.0", [" cc0", " creative commons zero"], r"(?:cc0|creative commons zero)(?: 1 0)?(?: universal)?")]


def rules() -> list[tuple[str, int, float, str, list[str], str]]:
    """(label, priority, score, keyword, name_keywords, pattern) for every licence and wording, and for every sentence."""
    return [
        (label, rank, score, keyword, beginnings, wording.replace("{}", name))
        for label, beginnings, name in names()
        for rank, score, keyword, wording in WORDINGS
    ] + [(label, 3, 0.9, text, [f" {text} "], text) for label, text in TEXTS]
