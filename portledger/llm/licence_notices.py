"""Standard licence notice templates and hard negatives for training the licence classifier."""

# Templates by licence family: the publisher's recommended notices, licence identifiers and best-known clauses.
NOTICES = {
    "agpl": (
        "Licensed under the GNU Affero General Public License",
        "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License",
        "SPDX-License-Identifier: AGPL-3.0",
    ),
    "apache": (
        "Licensed under the Apache License, Version 2.0",
        "Distributed under the Apache 2.0 license",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "SPDX-License-Identifier: Apache-2.0",
    ),
    "bsd": (
        "Licensed under the BSD 3-Clause License",
        "Use of this source code is governed by a BSD-style license",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
        "SPDX-License-Identifier: BSD-2-Clause",
    ),
    "cc-by": (
        "Licensed under CC BY 4.0",
        "This work is licensed under a Creative Commons Attribution 4.0 International License",
    ),
    "cc-by-nc": (
        "Licensed under CC BY-NC 4.0",
        "Licensed under CC BY-NC-SA 4.0",
        "Licensed under CC BY-NC-ND 4.0",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike License",
    ),
    "cc-by-nd": (
        "Licensed under CC BY-ND 4.0",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    "cc-by-sa": (
        "Licensed under CC BY-SA 4.0",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "gpl": (
        "Licensed under the GNU General Public License",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License",
        "Released under the GNU GPL",
        "SPDX-License-Identifier: GPL-3.0",
    ),
    "lgpl": (
        "Licensed under the GNU Lesser General Public License",
        "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License",
        "SPDX-License-Identifier: LGPL-2.1",
    ),
    "mit": (
        "Licensed under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
        "SPDX-License-Identifier: MIT",
    ),
    "mpl": (
        "Licensed under the Mozilla Public License",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "SPDX-License-Identifier: MPL-2.0",
    ),
    "proprietary": (
        "All rights reserved",
        "No part of this publication may be reproduced without prior written permission",
        "Unauthorized copying of this file is strictly prohibited",
    ),
    "public-domain": (
        "This work is dedicated to the public domain",
        "This is free and unencumbered software released into the public domain",
        "CC0 1.0 Universal",
    ),
}

# Phrases that can precede or follow a notice of any family.
NOTICE_PREFIXES = (
    "",
    "This work is",
    "This software is released",
    "Copyright the authors.",
    "Text is available",
    "Note:",
)
NOTICE_SUFFIXES = (
    "",
    "version 2",
    "version 3 or later",
    "unless stated otherwise",
    "See the file LICENSE for details.",
)

# Sentences that share vocabulary with licence notices but state no licence terms.
HARD_NEGATIVES = (
    "She renewed her driver's license at the public office",
    "The pub is licensed to sell beer under strict terms",
    "He studied at MIT and later released a new version of his work",
    "The general public has rights under the law",
    "All seats are reserved for members",
    "The Apache lived in the south west",
    "Creative people meet on the commons",
    "Entry is free of charge for any person under 4",
    "The domain name is open to the public",
    "This software reads the source file and writes a binary copy",
    "Smoking is strictly prohibited in this part of the building",
    "The gnu is an antelope, and the lesser kudu is another",
    "Version 2.0 of the international code was distributed without modification",
    "Sie kommt mit dem Zug",
)

# Words too common to be useful features on their own.
STOP_WORDS = frozenset(
    "a all and any are at be by can in into is it may no of or the this to with you".split()
)
