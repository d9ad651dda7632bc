"""Public license notices, by SPDX identifier: short statements and the texts or headers put into files."""

_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software."""
_BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met: Redistributions of source code must retain the above copyright notice, this
list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution."""
_BSD_NAMES = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission."""
_BSD_ADVERTISING = """All advertising materials mentioning features or use of this software must display the following
acknowledgement: This product includes software developed by the organization."""
_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted"""
_GPL_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your
option) any later version."""
_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"""

RESERVED = "proprietary"
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", _MIT_GRANT),
    ("BSD-2-Clause", _BSD_GRANT),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", _APACHE_HEADER),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", _GPL_HEADER),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related rights to this work."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    (RESERVED, "All rights reserved."),
    ("BSD-3-Clause", f"{_BSD_GRANT} {_BSD_NAMES}"),
    ("BSD-4-Clause", f"{_BSD_GRANT} {_BSD_ADVERTISING} {_BSD_NAMES}"),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("ISC", f"{_ISC_GRANT}, provided that the above copyright notice and this permission notice appear in all copies."),
    ("ISC", "Licensed under the ISC License."),
    ("0BSD", f"{_ISC_GRANT}."),
    ("Zlib", """Permission is granted to anyone to use this software for any purpose, including commercial applications, and
     to alter it and redistribute it freely, subject to the following restrictions"""),
    ("BSL-1.0", """Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software
     and accompanying documentation covered by this license (the "Software") to use, reproduce, display, distribute,
     execute, and transmit the Software, and to prepare derivative works of the Software"""),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1"),
    ("EPL-1.0", """This program and the accompanying materials are made available under the terms of the Eclipse Public
     License v1.0"""),
    ("EPL-2.0", """This program and the accompanying materials are made available under the terms of the Eclipse Public
     License 2.0"""),
    ("CDDL-1.0", """The contents of this file are subject to the terms of the Common Development and Distribution
     License"""),
    ("OFL-1.1", "This Font Software is licensed under the SIL Open Font License, Version 1.1."),
]

# Family, version and name of the GNU licenses.
_GNU = [("GPL", "2", "General"), ("GPL", "3", "General"), ("LGPL", "2", "Library General"), ("LGPL", "2", "Lesser General"),
        ("LGPL", "2.1", "Lesser General"), ("LGPL", "3", "Lesser General"), ("AGPL", "3", "Affero General")]
for _family, _version, _name in _GNU:
    _license = f"{_family}-{_version if '.' in _version else _version + '.0'}"
    NOTICES += [
        (_license, f"GNU {_name} Public License, version {_version}"),
        (_license, f"GNU {_name} Public License v{_version}"),
        (_license, f"""This program is free software; you can redistribute it and/or modify it under the terms of the GNU {_name}
         Public License as published by the Free Software Foundation; either version {_version} of the License, or (at your
         option) any later version."""),
        (_license, f"""This program is free software; you can redistribute it and/or modify it under the terms of the GNU {_name}
         Public License version {_version} as published by the Free Software Foundation."""),
    ]

# Codes and names of the Creative Commons licenses, and what they are called up to version 3.0.
_CC = [("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
       ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
       ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")]
for _code, _name in _CC:
    for _version in ("2.0", "2.5", "3.0", "4.0"):
        _name_then = _name if _version == "4.0" else _name.replace("NoDerivatives", "NoDerivs")
        _place = {"3.0": " Unported", "4.0": " International"}.get(_version, "")
        NOTICES += [
            (f"CC-{_code}-{_version}", f"CC {_code} {_version}"),
            (f"CC-{_code}-{_version}", f"{_name_then} {_version}{_place}"),
            (f"CC-{_code}-{_version}", f"This work is licensed under a Creative Commons {_name_then} {_version}{_place} License."),
        ]

# Words that tell licenses of one family apart, besides version numbers: a place has those of its notice and no others.
TELLING = "lesser affero sharealike noncommercial noderivatives noderivs"
# Words of clauses that only some licenses of a family have: a place has those of its notice.
CLAUSES = "neither advertising organization"
