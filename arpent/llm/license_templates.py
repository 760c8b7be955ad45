"""Default licence names and standard notices for licence scanning."""

from typing import NamedTuple


class Template(NamedTuple):
    """Text that identifies a licence. A ``phrase`` must match in full; a notice may also match with edits."""

    label: str
    text: str
    phrase: bool = False


# Licence names, followed by the official notices published for file headers and page footers.
TEMPLATES = (
    Template("mit", "MIT License", phrase=True),
    Template("apache", "Apache License", phrase=True),
    Template("gpl", "General Public License", phrase=True),
    Template("agpl", "GNU Affero General Public License"),
    Template(
        "apache",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at""",
    ),
    Template(
        "bsd",
        """Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met: Redistributions of source code must retain the above copyright
        notice, this list of conditions and the following disclaimer.""",
    ),
    Template("cc-by", "CC BY 4.0"),
    Template("cc-by", "Creative Commons Attribution 4.0 International"),
    Template("cc-by-nc", "CC BY-NC"),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Template("cc-by-nd", "CC BY-ND"),
    Template("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    Template("cc0", "CC0 1.0 Universal"),
    Template(
        "gpl",
        """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
        General Public License as published by the Free Software Foundation, either version 3 of the License, or
        (at your option) any later version.""",
    ),
    Template(
        "isc",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    ),
    Template("lgpl", "GNU Lesser General Public License"),
    Template(
        "mit",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
        following conditions:""",
    ),
    Template("mpl", "Mozilla Public License"),
    Template("proprietary", "All rights reserved"),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
)
