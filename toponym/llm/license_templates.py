"""Wording of common licence notices, by SPDX identifier."""

TEMPLATES: dict[str, tuple[str, ...]] = {
    "MIT": (
        "under the MIT License",
        "The MIT License (MIT)",
        "MIT License Copyright (c)",
        "SPDX-License-Identifier: MIT",
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), "
        "to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
        "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so",
    ),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0",
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 License",
        "under the Apache License",
        "SPDX-License-Identifier: Apache-2.0",
    ),
    "GPL": (
        "GNU General Public License",
        "under the GNU GPL",
        "under the GPL license",
        "SPDX-License-Identifier: GPL",
        "licensed under the GNU General Public License, version",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
    ),
    "LGPL": ("GNU Lesser General Public License", "under the GNU LGPL", "under the LGPL license", "SPDX-License-Identifier: LGPL", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",),
    "AGPL-3.0": ("GNU Affero General Public License", "under the GNU AGPL", "under the AGPL license", "SPDX-License-Identifier: AGPL-3.0", "under the terms of the GNU Affero General Public License as published by the Free Software Foundation",),
    "MPL-2.0": ("Mozilla Public License 2.0", "Mozilla Public License, Version 2.0", "under the Mozilla Public License", "SPDX-License-Identifier: MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",),
    "BSD": ("under the BSD License", "BSD 2-Clause License", "BSD 3-Clause License", "under a BSD-style license", "SPDX-License-Identifier: BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",),
    "ISC": ("under the ISC License", "SPDX-License-Identifier: ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",),
    "CC-BY-4.0": (
        "under CC BY 4.0",
        "Creative Commons Attribution 4.0",
        "SPDX-License-Identifier: CC-BY-4.0",
        "Licensed under CC BY 4.0.",
        "licensed under a Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-SA-4.0": (
        "under CC BY-SA 4.0",
        "Creative Commons Attribution-ShareAlike 4.0",
        "SPDX-License-Identifier: CC-BY-SA-4.0",
        "Licensed under CC BY-SA 4.0.",
        "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "CC-BY-NC-4.0": (
        "under CC BY-NC 4.0",
        "Creative Commons Attribution-NonCommercial 4.0",
        "SPDX-License-Identifier: CC-BY-NC-4.0",
        "Licensed under CC BY-NC 4.0.",
        "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "Unlicense": ("under the Unlicense", "SPDX-License-Identifier: Unlicense", "This is free and unencumbered software released into the public domain.",),
}
