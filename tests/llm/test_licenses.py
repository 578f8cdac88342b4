from taxilens.llm.licenses import NOTICES, find_licenses


def test_notices_are_found_among_other_words(spark):
    texts = [f"some words before it.\n{text}\nand {'more ' * n} words" for n, texts in enumerate(NOTICES.values()) for text in texts]
    names = [name for name, texts in NOTICES.items() for _ in texts]
    found = find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["license"]) for r in found) == list(enumerate(names))
    assert all(r["containment"] == 1.0 and r["word"] == 4 for r in found)


def test_an_edited_notice_is_found_and_mentions_are_not(spark):
    texts = [
        "Permission is hereby granted, free of charge, to any person obtaining one copy of this software and associated documentation files",
        "The license of this car is new. Public general meetings are held under the old tree.",
    ]
    found = find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [(r["doc_id"], r["license"]) for r in found] == [(0, "MIT")] and 0.8 <= found[0]["containment"] < 1


def test_headers_and_terms_go_by_their_own_name(spark):
    gnu = (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published "
        "by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
    )
    bsd = """Redistribution and use in source and binary forms, with or without
        modification, are permitted provided that the following conditions are met:
        {} Redistributions of source code must retain the above copyright notice, this
        list of conditions and the following disclaimer.
        {} Redistributions in binary form must reproduce the above copyright notice,
        this list of conditions and the following disclaimer in the documentation
        and/or other materials provided with the distribution.
        {} THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES"""
    names = """{} Neither the name of the copyright holder nor the names of its
        contributors may be used to endorse or promote products derived from
        this software without specific prior written permission."""
    texts = {
        gnu.format("General Public License", "3"): "GPL-3.0",
        gnu.format("General Public License", "2"): "GPL-2.0",
        gnu.format("Lesser General Public License", "3"): "LGPL-3.0",
        gnu.format("Lesser General Public License", "2.1"): "LGPL-2.1",
        gnu.format("Affero General Public License", "3"): "AGPL-3.0",
        bsd.format("*", "*", ""): "BSD-2-Clause",
        bsd.format("1.", "2.", ""): "BSD-2-Clause",
        bsd.format("*", "*", names.format("*")): "BSD-3-Clause",
        bsd.format("1.", "2.", names.format("3.")): "BSD-3-Clause",
        "# SPDX-License-Identifier: GPL-2.0-only": "GPL-2.0",
        "Licensed under the Apache License 2.0": "Apache-2.0",
    }
    found = find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["license"]) for r in found) == list(enumerate(texts.values()))


def test_odd_rows(odd_docs, no_docs):
    assert find_licenses(odd_docs).collect() == [] and find_licenses(no_docs).collect() == []
