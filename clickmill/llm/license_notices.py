"""Notice templates for common licences."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline

from clickmill.functions.text import json_literal

# Common licence names by SPDX identifier. Each name is combined with every notice format below.
LICENSE_NAMES = {
    "AGPL-3.0": ["the GNU Affero General Public License, version 3"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache 2.0 License"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "CC-BY-4.0": [
        "CC BY 4.0",
        "a Creative Commons Attribution 4.0 International License",
    ],
    "CC-BY-NC-4.0": [
        "CC BY-NC 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
    ],
    "CC-BY-ND-4.0": [
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives 4.0 International License",
    ],
    "CC-BY-SA-4.0": [
        "CC BY-SA 4.0",
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
    ],
    "CC0-1.0": ["CC0 1.0 Universal"],
    "GPL-2.0": ["the GNU General Public License, version 2"],
    "GPL-3.0": ["the GNU General Public License, version 3"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3"],
    "MIT": ["the MIT License"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0"],
}
NOTICE_FORMATS = [
    "Licensed under {}",
    "Released under {}",
    "Distributed under {}",
    "under the terms of {}",
]

# Excerpts from licence texts and standard headers, plus the "All rights reserved" notice.
LICENSE_EXCERPTS = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except "
    "in compliance with the License. You may obtain a copy of the License at",
    "BSD-3-Clause": "nor the names of its contributors may be used to endorse or promote products derived from this "
    "software without specific prior written permission",
    "GPL-2.0": "you can redistribute it and/or modify it under the terms of the GNU General Public License as "
    "published by the Free Software Foundation; either version 2 of the License",
    "GPL-3.0": "you can redistribute it and/or modify it under the terms of the GNU General Public License as "
    "published by the Free Software Foundation, either version 3 of the License",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
    "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "LicenseRef-All-Rights-Reserved": "All rights reserved",
    "LicenseRef-BSD-Style": "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met",
    "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
    "associated documentation files (the Software), to deal in the Software without restriction",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "Unlicense": "This is free and unencumbered software released into the public domain",
}


def common_notices(spark: SparkSession) -> DataFrame:
    """Return the built-in templates as a DataFrame with ``license`` and ``text`` columns."""
    notices = [
        *(
            (spdx_id, fmt.format(name))
            for spdx_id, names in LICENSE_NAMES.items()
            for name in names
            for fmt in NOTICE_FORMATS
        ),
        *(
            (spdx_id, f"SPDX-License-Identifier: {spdx_id}")
            for spdx_id in LICENSE_NAMES
        ),
        *LICENSE_EXCERPTS.items(),
    ]
    rows = [{"license": spdx_id, "text": text} for spdx_id, text in notices]
    return spark.range(1).select(
        inline(json_literal(rows, "array<struct<license: string, text: string>>"))
    )
