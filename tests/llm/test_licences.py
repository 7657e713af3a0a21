"""Licence texts in their usual layouts. Holders and programs are made up for the tests."""

from __future__ import annotations

import pytest

from fareline.llm import licences

MIT = """MIT License

Copyright (c) 2020 Jane Roe

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.
"""
BSD = """// Copyright 2008 Acme Inc.  All rights reserved.
//
// Redistribution and use in source and binary forms, with or without
// modification, are permitted provided that the following conditions are
// met:
//
//     * Redistributions of source code must retain the above copyright
// notice, this list of conditions and the following disclaimer.
//     * Redistributions in binary form must reproduce the above
// copyright notice, this list of conditions and the following disclaimer
// in the documentation and/or other materials provided with the
// distribution.
"""
NAMES = """//     * Neither the name of Acme Inc. nor the names of its
// contributors may be used to endorse or promote products derived from
// this software without specific prior written permission.
"""
GNU = """# Copyright (C) 2019 Jane Roe
#
# This {} is free software; you can redistribute it and/or
# modify it under the terms of the GNU {} as published by the
# Free Software Foundation; {}.
"""
LATER = "either version {} of the License, or (at your option) any later version"


@pytest.mark.parametrize(
    ("text", "licence"),
    [
        (MIT, "MIT"),
        (BSD, "BSD-2-Clause"),
        (BSD + NAMES, "BSD-3-Clause"),
        (GNU.format("program", "General Public License", "version 2 of the License"), "GPL-2.0-only"),
        (GNU.format("program", "General Public License", LATER.format(3)), "GPL-3.0-or-later"),
        (GNU.format("library", "Lesser General Public License", LATER.format("2.1")), "LGPL-2.1-or-later"),
        (GNU.format("program", "Affero General Public License", LATER.format(3)), "AGPL-3.0-or-later"),
        ("GNU GENERAL PUBLIC LICENSE\n   Version 2, June 1991\n\nCopyright (C) 1989", "GPL-2.0-only"),
        ("This is free and unencumbered software released into the public domain.\n\nAnyone", "Unlicense"),
        ("Creative Commons Legal Code\n\nCC0 1.0 Universal\n\n", "CC0-1.0"),
        ("Eclipse Public License - v 2.0\n\nTHE ACCOMPANYING PROGRAM", "EPL-2.0"),
    ],
)
def test_usual_layouts(text, licence):
    assert [x[0] for x in licences.licences(text)] == [licence]


def test_a_notice_ends_with_its_line():
    text = "no full stop\nThis work is licensed under the GNU General Public License, version 3\nmore text"
    assert [text[a:b] for _, a, b in licences.licences(text)] == [text.split("\n")[1]]
