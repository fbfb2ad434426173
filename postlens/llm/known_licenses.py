"""Default catalog of licence texts and notices, keyed by SPDX identifier.

Case, punctuation, line breaks and copyright lines are normalised away and do not affect matching.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions.constants import constant_array

_BSD_CONDITIONS = """
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met:
    1. Redistributions of source code must retain the above copyright notice, this list of
    conditions and the following disclaimer.
    2. Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution.
"""
_BSD_ENDORSEMENT = """
    3. Neither the name of the copyright holder nor the names of its contributors may be used to
    endorse or promote products derived from this software without specific prior written
    permission.
"""
_BSD_DISCLAIMER = """
    This software is provided by the copyright holders and contributors "as is" and any express or
    implied warranties, including, but not limited to, the implied warranties of merchantability and
    fitness for a particular purpose are disclaimed. In no event shall the copyright holder or
    contributors be liable for any direct, indirect, incidental, special, exemplary, or
    consequential damages (including, but not limited to, procurement of substitute goods or
    services; loss of use, data, or profits; or business interruption) however caused and on any
    theory of liability, whether in contract, strict liability, or tort (including negligence or
    otherwise) arising in any way out of the use of this software, even if advised of the
    possibility of such damage.
"""
_ISC_GRANT = """
    Permission to use, copy, modify, and/or distribute this software for any purpose with or without
    fee is hereby granted
"""
_ISC_CONDITION = """
    provided that the above copyright notice and this permission notice appear in all copies.
"""
_ISC_DISCLAIMER = """
    The software is provided "as is" and the author disclaims all warranties with regard to this
    software including all implied warranties of merchantability and fitness. In no event shall the
    author be liable for any special, direct, indirect, or consequential damages or any damages
    whatsoever resulting from loss of use, data or profits, whether in an action of contract,
    negligence or other tortious action, arising out of or in connection with the use or performance
    of this software.
"""
MIT = """
    Permission is hereby granted, free of charge, to any person obtaining a copy of this software
    and associated documentation files (the "Software"), to deal in the Software without
    restriction, including without limitation the rights to use, copy, modify, merge, publish,
    distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
    Software is furnished to do so, subject to the following conditions:

    The above copyright notice and this permission notice shall be included in all copies or
    substantial portions of the Software.

    The Software is provided "as is", without warranty of any kind, express or implied, including
    but not limited to the warranties of merchantability, fitness for a particular purpose and
    noninfringement. In no event shall the authors or copyright holders be liable for any claim,
    damages or other liability, whether in an action of contract, tort or otherwise, arising from,
    out of or in connection with the Software or the use or other dealings in the Software.
"""
_ZLIB = """
    This software is provided 'as-is', without any express or implied warranty. In no event will the
    authors be held liable for any damages arising from the use of this software.
    Permission is granted to anyone to use this software for any purpose, including commercial
    applications, and to alter it and redistribute it freely, subject to the following restrictions:
    1. The origin of this software must not be misrepresented; you must not claim that you wrote the
    original software. If you use this software in a product, an acknowledgment in the product
    documentation would be appreciated but is not required.
    2. Altered source versions must be plainly marked as such, and must not be misrepresented as
    being the original software.
    3. This notice may not be removed or altered from any source distribution.
"""
_APACHE_HEADER = """
    Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
    in compliance with the License. You may obtain a copy of the License at
    http://www.apache.org/licenses/LICENSE-2.0
    Unless required by applicable law or agreed to in writing, software distributed under the
    License is distributed on an "as is" basis, without warranties or conditions of any kind, either
    express or implied. See the License for the specific language governing permissions and
    limitations under the License.
"""
_MOZILLA_HEADER = """
    This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy
    of the MPL was not distributed with this file, You can obtain one at
    http://mozilla.org/MPL/2.0/.
"""
_GNU_HEADER = """
    This program is free software: you can redistribute it and/or modify it under the terms of the
    {name} as published by the Free Software Foundation, either version 3 of the License, or (at
    your option) any later version.
    This program is distributed in the hope that it will be useful, but without any warranty;
    without even the implied warranty of merchantability or fitness for a particular purpose. See
    the {name} for more details.
    You should have received a copy of the {name} along with this program. If not, see
    <http://www.gnu.org/licenses/>.
"""

# Full licence texts, or the standard header for licences too long to embed in a source file.
LICENSE_TEXTS = {
    "MIT": MIT,
    "BSD-2-Clause": _BSD_CONDITIONS + _BSD_DISCLAIMER,
    "BSD-3-Clause": _BSD_CONDITIONS + _BSD_ENDORSEMENT + _BSD_DISCLAIMER,
    "ISC": _ISC_GRANT + _ISC_CONDITION + _ISC_DISCLAIMER,
    "0BSD": _ISC_GRANT + _ISC_DISCLAIMER,
    "Zlib": _ZLIB,
    "Apache-2.0": _APACHE_HEADER,
    "MPL-2.0": _MOZILLA_HEADER,
    "GPL-3.0": _GNU_HEADER.format(name="GNU General Public License"),
    "LGPL-3.0": _GNU_HEADER.format(name="GNU Lesser General Public License"),
    "AGPL-3.0": _GNU_HEADER.format(name="GNU Affero General Public License"),
}

# Canonical digests of the published texts of long licences. If a text ends with an appendix on how
# to apply it, the additional digests cover only its terms.
FULL_TEXT_DIGESTS = {
    "Apache-2.0": [
        "f60f8d2e92e99fe178d9276783a2fd857f8a3f6edf37446a099e0483cebce6d2",
        "e5973be2bfbeb124ea99d765ba259a425d123f4b33b3acb078ceb3a802d757fa",
        "4a5c997f699d48a9d5d896407c9483ff173d598244ff0c434b9d500b0a6e23c1",
    ],
    "CC0-1.0": ["2132d310533b586537ad67cc28b2334fc533ec4cf489177ae01f89954523c1de"],
    "GFDL-1.2": ["14e38fe255b8c3b46e4ef8f98d5e1b93ab1b52177615c0853879e38309be705c"],
    "GFDL-1.3": ["c956c133b63da8eb5d66d4eadf1d9bc9c7adbdb4faaa4d86fa7deb7864c519c4"],
    "GPL-2.0": [
        "5fc8d1eb79e6808272a01e6e9ae6b8d734050881e58db56a51c96db3926d9367",
        "3f4f55ef8c3c9732171ec35fe19de593a34a9657aabe4e69a32242e85e18b370",
    ],
    "GPL-3.0": [
        "b689a527ff3330ae8fefb6c4db95a9e7c8268acb7d9938fae86558fb2dfd560e",
        "7fcd902aa0da0d6989674f01ac9882fb3e8c4fe407ed1a8282b525465b261903",
    ],
    "LGPL-2.0": [
        "9c605ac1baafe7fecfa5992647a430501a3e1d758205af8d28443f7b487d6cd4",
        "8e47f47c0d29da672548a42b493f9daa7feda94b5e786242cf6886d175bd5674",
    ],
    "LGPL-2.1": [
        "c3eb20dce867ac44c490f1c9e22a60be1d3e3d7a14e446559b536ed01e99edce",
        "0ee3efb78dfadae0e3b326d8c0d94336441c1fe32fbd6fbdbc4e4e87750bb6d9",
    ],
    "LGPL-3.0": ["a998df015deafedebb3ccb9677c0a7656a455b5b9aac95fb4356cdc13ef54d98"],
    "MPL-1.1": ["dc67d8346da48d65f3d552589decb74a66fef709f2786b286f5d30290e46c584"],
    "MPL-2.0": ["39648de33ef70f19ceb64c82453269b36e1bcd115d045991ed104bf773571a57"],
}

# Names used for each licence in titles and one-line notices, in addition to its SPDX identifier.
LICENSE_ALIASES = {
    "MIT": ["MIT License (MIT)", "Expat"],
    "BSD-2-Clause": ["2-clause BSD", "Simplified BSD"],
    "BSD-3-Clause": ["3-clause BSD", "New BSD", "Modified BSD"],
    "ISC": [],
    "0BSD": ["BSD Zero Clause", "Zero-Clause BSD"],
    "Zlib": [],
    "Unlicense": [],
    "Apache-2.0": ["Apache License 2.0", "Apache License, Version 2.0"],
    "MPL-2.0": ["Mozilla Public License 2.0", "Mozilla Public License, version 2.0"],
    "GPL-2.0": ["GPLv2", "GNU GPL v2", "GNU General Public License, version 2"],
    "GPL-3.0": ["GPLv3", "GNU GPL v3", "GNU General Public License, version 3"],
    "LGPL-2.1": ["LGPLv2.1", "GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["LGPLv3", "GNU Lesser General Public License, version 3"],
    "AGPL-3.0": ["AGPLv3", "GNU Affero General Public License, version 3"],
    "CC0-1.0": ["CC0", "CC0 1.0 Universal"],
    "CC-BY-4.0": ["Creative Commons Attribution 4.0 International"],
    "CC-BY-SA-3.0": ["Creative Commons Attribution-ShareAlike 3.0 Unported"],
    "CC-BY-SA-4.0": ["Creative Commons Attribution-ShareAlike 4.0 International"],
    "CC-BY-ND-4.0": ["Creative Commons Attribution-NoDerivatives 4.0 International"],
    "CC-BY-NC-4.0": ["Creative Commons Attribution-NonCommercial 4.0 International"],
    "CC-BY-NC-SA-4.0": [
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International"
    ],
    "CC-BY-NC-ND-4.0": [
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International"
    ],
}
ALL_RIGHTS_RESERVED = "All rights reserved."

# The parts of a one-line notice, such as "This work is licensed under the MIT License."
_NOTICE_SUBJECTS = [
    "",
    "This work is",
    "This project is",
    "This software is",
    "This file is",
]
_NOTICE_VERBS = ["licensed", "released", "distributed", "available"]


def full_text_digests(spark: SparkSession) -> DataFrame:
    """Return ``FULL_TEXT_DIGESTS`` as a DataFrame with ``digest`` and ``license`` columns."""
    entries = [
        {"digest": digest, "license": spdx_id}
        for spdx_id, digests in FULL_TEXT_DIGESTS.items()
        for digest in digests
    ]
    entries_array = constant_array(entries, "STRUCT<digest: STRING, license: STRING>")
    return spark.range(1, numPartitions=1).select(F.inline(entries_array))


def default_catalog(spark: SparkSession) -> DataFrame:
    """Build the default catalog of ``license`` identifiers and their ``text`` variants.

    Covers licence texts with and without titles, one-line notices, SPDX tags and the standalone
    "All rights reserved" notice.
    """

    def explode_literals(values: list[str]) -> Column:
        return F.explode(constant_array(values, "STRING"))

    entries = [
        {
            "license": spdx_id,
            "names": [spdx_id, *aliases],
            "body": LICENSE_TEXTS.get(spdx_id),
        }
        for spdx_id, aliases in LICENSE_ALIASES.items()
    ]
    entry_type = "STRUCT<license: STRING, names: ARRAY<STRING>, body: STRING>"
    single_row = spark.range(1, numPartitions=1)
    licenses = single_row.select(F.inline(constant_array(entries, entry_type)))
    title_variants = (
        licenses.withColumn("name", F.explode("names"))
        .withColumn("article", explode_literals(["", "the"]))
        .withColumn("ending", explode_literals(["", "License"]))
        .withColumn("title", F.concat_ws(" ", "article", "name", "ending"))
    )
    notices = (
        title_variants.withColumn("subject", explode_literals(_NOTICE_SUBJECTS))
        .withColumn("verb", explode_literals(_NOTICE_VERBS))
        .selectExpr("license", "concat_ws(' ', subject, verb, 'under', title) AS text")
    )
    full_texts = (
        title_variants.filter("body IS NOT NULL")
        .withColumn("heading", F.expr("explode(array('', title))"))
        .withColumn("reservation", explode_literals(["", ALL_RIGHTS_RESERVED]))
        .select("license", F.concat_ws("\n", "heading", "reservation", "body"))
    )
    spdx_tags = licenses.selectExpr(
        "license", "concat('SPDX-License-Identifier: ', license)"
    )
    rights_reserved = single_row.select(
        F.lit("LicenseRef-All-Rights-Reserved"), F.lit(ALL_RIGHTS_RESERVED)
    )
    return notices.union(full_texts).union(spdx_tags).union(rights_reserved)
