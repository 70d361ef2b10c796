"""Wordings of the usual licences, by identifier: texts or their openings, standard headers and short forms."""

from __future__ import annotations

# How texts refer to a licence by name.
PHRASES = ["Licensed under {}", "Released under {}", "Distributed under {}", "Available under {}", "Published under {}",
           "Under the terms of {}"]
NAMES = {
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache License 2.0", "the Apache 2.0 License"],
    "MIT": ["the MIT License", "an MIT License", "the terms of the MIT License"],
    "ISC": ["the ISC License", "the terms of the ISC License"],
    "BSD-2-Clause": ["the BSD 2-Clause License", "the 2-Clause BSD License", "the Simplified BSD License"],
    "BSD-3-Clause": ["the BSD 3-Clause License", "the 3-Clause BSD License", "the New BSD License", "the Modified BSD License"],
    "MPL-2.0": ["the Mozilla Public License 2.0", "the Mozilla Public License, Version 2.0", "the Mozilla Public License, v. 2.0"],
    "EPL-2.0": ["the Eclipse Public License 2.0", "the Eclipse Public License, Version 2.0", "the Eclipse Public License v. 2.0"],
    "BSL-1.0": ["the Boost Software License, Version 1.0", "the Boost Software License 1.0"],
    "Unlicense": ["the Unlicense license", "the terms of the Unlicense"],
    "Zlib": ["the zlib License", "the zlib/libpng License"],
    "CC0-1.0": ["CC0 1.0", "the CC0 1.0 Universal", "the Creative Commons CC0 1.0", "the Creative Commons Zero"],
}
for _id, _name, _short, _versions in [("GPL", "GNU General Public License", "GPL", ["2", "3"]),
                                      ("LGPL", "GNU Lesser General Public License", "LGPL", ["2.1", "3"]),
                                      ("AGPL", "GNU Affero General Public License", "AGPL", ["3"])]:
    for _v in _versions:
        NAMES[f"{_id}-{_v if '.' in _v else _v + '.0'}"] = [
            f"the {_name}, version {_v}", f"the {_name} v{_v}", f"the {_name} {_v}", f"version {_v} of the {_name}",
            f"the GNU {_short} v{_v}", f"the GNU {_short} version {_v}", f"the {_short} version {_v}", f"the {_short} v{_v} license"]
for _code, _name in [("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
                     ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                     ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")]:
    for _v, _port in [("4.0", "International"), ("3.0", "Unported")]:
        NAMES[f"CC-{_code}-{_v}"] = [f"CC {_code} {_v}", f"a CC {_code} {_v}", f"the CC {_code} {_v}",
                                     f"a Creative Commons {_name} {_v} {_port} License", f"the Creative Commons {_name} {_v} {_port} License",
                                     f"Creative Commons {_name} {_v}"]

_AS_IS = ("THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE"
          " WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.")
_BSD = ("Redistribution and use in source and binary forms, with or without modification,"
        " are permitted provided that the following conditions are met")
_BSD_2 = (_BSD + ": 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the"
          " following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of"
          " conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.")
_BSD_3 = (" 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote"
          " products derived from this software without specific prior written permission.")
_BSD_END = " THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\""


def _gnu_header(name: str, version: str, what: str = "This program") -> str:
    return (f"{what} is free software: you can redistribute it and/or modify it under the terms of the {name}"
            f" as published by the Free Software Foundation, either version {version} of the License")


def _gnu_older_header(name: str, version: str, what: str = "This program") -> str:
    return (f"{what} is free software; you can redistribute it and/or modify it under the terms of the {name}"
            f" as published by the Free Software Foundation; version {version} of the License")


_GPL, _LGPL, _AGPL = ("GNU General Public License", "GNU Lesser General Public License", "GNU Affero General Public License")
_COPIES = "Everyone is permitted to copy and distribute verbatim copies of this license document, but changing it is not allowed."
_FSF = "Free Software Foundation, Inc."

TEXTS = [
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE,"
                   " REPRODUCTION, AND DISTRIBUTION"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in"
                   " compliance with the License. You may obtain a copy of the License at"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"
            " and associated documentation files, to deal in the Software without restriction"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
            " documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation"
            " the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to"
            " permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright"
            " notice and this permission notice shall be included in all copies or substantial portions of the Software. " + _AS_IS),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby"
            " granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby"
             " granted. THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES"),
    ("BSD-3-Clause", _BSD),
    ("BSD-2-Clause", _BSD_2 + _BSD_END),
    ("BSD-3-Clause", _BSD_2 + _BSD_3 + _BSD_END),
    ("GPL-2.0", f"{_GPL} Version 2, June 1991 Copyright (C) 1989, 1991 {_FSF}"),
    ("GPL-3.0", f"{_GPL} Version 3, 29 June 2007 Copyright (C) 2007 {_FSF} <https://fsf.org/> {_COPIES}"),
    ("LGPL-2.1", f"{_LGPL} Version 2.1, February 1999 Copyright (C) 1991, 1999 {_FSF}"),
    ("LGPL-3.0", f"{_LGPL} Version 3, 29 June 2007 Copyright (C) 2007 {_FSF} <https://fsf.org/> {_COPIES}"),
    ("AGPL-3.0", f"{_AGPL} Version 3, 19 November 2007 Copyright (C) 2007 {_FSF} <https://fsf.org/> {_COPIES}"),
    *[(f"GPL-{v}.0", header(_GPL, v)) for v in "23" for header in (_gnu_header, _gnu_older_header)],
    ("GPL-2.0", _gnu_header(_GPL, "2").replace("software:", "software;")),
    *[(f"LGPL-{v if '.' in v else v + '.0'}", header(_LGPL, v, what)) for v in ("2.1", "3") for what in ("This library", "This program")
      for header in (_gnu_header, _gnu_older_header)],
    *[("AGPL-3.0", header(_AGPL, "3")) for header in (_gnu_header, _gnu_older_header)],
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"),
    ("BSL-1.0", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and"
                " accompanying documentation covered by this license"),
    ("Unlicense", "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish,"
                  " use, compile, sell, or distribute this software"),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable"
             " for any damages arising from the use of this software. Permission is granted to anyone to use this software for any"
             " purpose, including commercial applications, and to alter it and redistribute it freely"),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
]

NOTICES = list(dict.fromkeys([*TEXTS, *[(license, f"{phrase.format(name)}.") for license, names in NAMES.items()
                                        for name in names for phrase in PHRASES]]))
