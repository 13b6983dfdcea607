"""Notices and full texts by which documents state their licence."""

NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "MIT": "Released under the MIT License",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "MIT permission": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
    "associated documentation files",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met",
}

#: Names by which sentences of any wording call a licence.
CALLED = {
    "Apache-2.0": ("Apache License Version 2.0", "the Apache License 2.0", "the Apache 2.0 License"),
    "GPL-2.0": ("GNU General Public License version 2", "GNU General Public License v2"),
    "GPL-3.0": ("GNU General Public License version 3", "GNU General Public License v3"),
    "LGPL-2.1": ("GNU Lesser General Public License version 2.1", "GNU Lesser General Public License v2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License version 3", "GNU Lesser General Public License v3"),
    "AGPL-3.0": ("GNU Affero General Public License version 3", "GNU Affero General Public License v3"),
    "MPL-2.0": ("Mozilla Public License Version 2.0", "Mozilla Public License v. 2.0", "the Mozilla Public License 2.0"),
}

#: Names too short to tell a licence by themselves; a verb before them makes them a notice.
SHORT_NAMES = {
    "MIT": ("the MIT License", "the terms of the MIT License", "an MIT license"),
    "ISC": ("the ISC License", "the terms of the ISC License"),
    "BSD": ("the BSD License", "the terms of the BSD License", "a BSD license"),
}
VERBS = ("licensed", "released", "distributed", "available", "published", "provided")

#: Names of the GNU licences and their versions, for the notice that source files carry.
GNU_NOTICES = {
    "GPL-2.0": ("General", "2"),
    "GPL-3.0": ("General", "3"),
    "LGPL-2.1": ("Lesser General", "2.1"),
    "LGPL-3.0": ("Lesser General", "3"),
    "AGPL-3.0": ("Affero General", "3"),
}

FULL_TEXTS = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to
whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission
notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT
WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A
PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE
SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS PROVIDED
"AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL
DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE
OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.""",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless
required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS"
BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language
governing permissions and limitations under the License.""",
    "Unlicense": """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any
purpose, commercial or non-commercial, and by any means.""",
}


def license_wordings() -> dict[str, list[str]]:
    """All templates of every licence: notices, names within a sentence, file headers and full texts."""
    found = {name: [text] for name, text in NOTICES.items()}
    # The version is one word of this notice's many, so the names below must tell it.
    del found["GPL-3.0"]
    for name, calls in CALLED.items():
        found.setdefault(name, []).extend(calls)
    for name, calls in SHORT_NAMES.items():
        found.setdefault(name, []).extend(f"{verb} under {call}" for verb in VERBS for call in calls)
    for name, (kind, version) in GNU_NOTICES.items():
        found[name].append(
            f"under the terms of the GNU {kind} Public License as published by the Free Software Foundation; "
            f"either version {version} of the License"
        )
    for name, text in FULL_TEXTS.items():
        found.setdefault(name, []).append(text)
    return found
