"""Tokens, packing, toxicity, licences and conversations. All texts are made up for the tests."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerline.llm import bpe, licenses, packing, threads, toxicity

ODD_TEXTS = ["", None, " ", "<|endoftext|>a<|endoftext|>", "a" * 3000, " \n\n x", "it's İ ΑΣ ǅ é नमस्ते 日本 \U0001f600!!", "x\u0085y z", "The, the. THE!?"]


def vocabulary_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def random_texts(n: int) -> list[str]:
    pick = random.Random(4)
    return ["".join(pick.choice("aabehst rn'é1,.\n ") for _ in range(pick.randrange(80))) for _ in range(n)]


def test_ids_and_texts_equal_the_library(docs):
    path = vocabulary_path("byte_bpe_50k.json")
    library, vocabulary = Tokenizer.from_file(path), bpe.Vocabulary.read(path)
    texts = ODD_TEXTS + random_texts(400)
    found = bpe.decode(bpe.encode(docs(enumerate(texts)), vocabulary), vocabulary).collect()
    for row in found:
        expected = library.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids
        assert row["ids"] == expected
        assert row["decoded"] == library.decode(expected, skip_special_tokens=False)


def test_only_words_that_fail_the_pair_test_are_merged():
    encoder = bpe.Vocabulary.read(vocabulary_path("byte_bpe_50k.json")).encoder()
    encoder.encode(["The house is on the hill"])
    assert encoder.exact_words == 0


def test_pieces_hold_the_library_ids_and_fill_sequences(docs):
    path = vocabulary_path("word_bpe_49k.json")
    library, texts = Tokenizer.from_file(path), ODD_TEXTS + random_texts(200) + ["word " * 150]
    with open(path, encoding="utf-8") as file:
        name = file.read()
    pieces = packing.saved(packing.token_pieces(docs(enumerate(texts)), name, 64, 1), "test-pieces")
    rows = packing.pack(pieces, 64).orderBy("id", "piece").collect()
    ids = {i: [] for i in range(len(texts))}
    for r in rows:
        assert r["start"] == len(ids[r["id"]]) and r["length"] == len(r["ids"]) // 4 <= 64
        ids[r["id"]] += np.frombuffer(r["ids"], "<u4").tolist()
    assert ids == {i: library.encode(t or "", add_special_tokens=False).ids + [1] for i, t in enumerate(texts)}
    at: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == at.get(r["sequence_id"], 0)
        at[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(at.values()) <= 64
    assert len(at) <= sum(r["length"] for r in rows) / 64 * 1.03 + 1


def test_packed_documents_hold_their_ids(docs):
    path = vocabulary_path("word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        found = packing.packed_documents(docs([(1, "The house is on the hill")]), file.read()).collect()
    expected = Tokenizer.from_file(path).encode("The house is on the hill", add_special_tokens=False).ids + [1]
    assert [np.frombuffer(r["ids"], "<u4").tolist() for r in found] == [expected]


def test_smallest_piece_gives_way_to_two():
    counts = np.zeros(11, np.int64)
    counts[[6, 3, 2]] = 1, 1, 2
    assert packing.fillings(counts)[0] == ([6, 2, 2], 1)


@pytest.fixture()
def reader():
    text = "the idiot said the moron was stupid and the stupid idiot was a moron " * 50
    symbols = toxicity._SYMBOL[np.frombuffer(text.encode(), np.uint8)]
    grams = (symbols[:-2] * toxicity.SYMBOLS + symbols[1:-1]) * toxicity.SYMBOLS + symbols[2:]
    return toxicity.Reader(toxicity.Restorer(np.bincount(grams, minlength=toxicity.SYMBOLS**3)))


def test_disguised_words_are_restored(reader):
    assert {"idiot", "moron", "stupid"} <= reader.words("1d10t! m0r0n stuuuupid") and "idiot" in reader.words("an i d i o t")


@pytest.mark.parametrize("text", ["idi" + "o" * 60 + "t", "i" + "-" * 30 + "d1" + "." * 30 + "0t", "i-d-i-o-t" + "!" * 50, "an 1 d 1 0 t", "1 d i 0 t !", "1d10" + "t" * 100_000])
def test_long_and_spaced_disguises_are_restored(reader, text):
    assert "idiot" in reader.words(text)


def test_toxicity_is_learned_from_labels(spark, docs):
    pick = random.Random(2)
    plain = lambda: " ".join(pick.choice(["river", "stone", "paper", "window", "garden", "winter"]) for _ in range(30))
    table = [(i, plain() + (" you idiot" if i % 3 == 0 else "")) for i in range(90)]
    table += [(200, plain() + " 1d1ot"), (201, plain()), (202, None), (203, "")]
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(90)], "doc_id long, toxic int")
    models = toxicity.train(docs(table), labels)
    found = {r["id"]: r["score"] for r in toxicity.score(docs(table), *models).collect()}
    assert found[200] > 0.5 > 0.3 > found[201] and found[202] == found[203] < 0.3
    kept = toxicity.without_toxic(docs(table), *models)
    assert kept.columns == docs([]).columns and {r["doc_id"] for r in kept.collect()} == {i for i, s in found.items() if s < 0.3}
    assert toxicity.score(docs([]), *toxicity.train(docs([]), labels.limit(0))).collect() == []


def test_every_license_sentence_has_a_mark():
    assert all(any(m in wording for m in licenses.MARKS) for wording in licenses.SENTENCES.values())


def test_license_rules_take_sentences_in_order(docs):
    table = [
        (1, "Some prose.\nLicensed under the APACHE License,  Version 2.0."), (2, None), (3, "a license"),
        (4, "You may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
        (5, "All rights reserved.\nReleased under the MIT License."),
        (6, "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ]
    found = {r["id"]: r["licenses"] for r in licenses.license_scan(docs(table)).collect()}
    assert found == {1: ["Apache-2.0"], 2: [], 3: [], 4: ["Apache-2.0"], 5: ["MIT", "all rights reserved"], 6: ["BSD-2-Clause"]}


APACHE = """Copyright 2020 The Authors

Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
See the License for the specific language governing permissions and
limitations under the License."""
MIT = """Copyright (c) 2020 The Authors

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software."""
GPL = """Copyright (C) 2020 The Authors
This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY."""
BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice.

3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission."""


LGPL = """This library is free software; you can redistribute it and/or
modify it under the terms of the GNU Lesser General Public
License as published by the Free Software Foundation; either
version 2.1 of the License, or (at your option) any later version."""
MPL = """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/."""
ISC = """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies."""


def test_identifiers_name_licenses(docs):
    table = [(1, "// SPDX-License-Identifier: MIT\ncode"), (2, "/* SPDX-License-Identifier: (GPL-2.0+ WITH Classpath-exception-2.0) OR Apache-2.0 */"), (3, "SPDX-License-Identifier:"), (4, "SPDX-")]
    found = {r["id"]: r["licenses"] for r in licenses.license_scan(docs(table)).collect()}
    assert found == {1: ["MIT"], 2: ["Apache-2.0", "GPL-2.0+"], 3: [], 4: []}
    assert licenses.license_scan(docs([])).collect() == []


def test_wrapped_license_headers_are_found(docs):
    headers = {"Apache-2.0": APACHE, "MIT": MIT, "GPL-3.0-or-later": GPL, "BSD-3-Clause": BSD, "LGPL-2.1-or-later": LGPL, "MPL-2.0": MPL, "ISC": ISC}
    headers["GPL-2.0-or-later"] = GPL.replace("software:", "software;").replace("Foundation, either version 3", "Foundation; either version 2")
    headers["AGPL-3.0-or-later"] = GPL.replace("GNU General", "GNU Affero General")
    older = GPL.replace("software:", "software;").replace("Foundation,", "Foundation;")
    texts = [(n, t) for n, t in [*headers.items(), ("GPL-3.0-or-later", older)]]
    texts += [(n, "/*\r\n" + "\r\n".join(f" * {line}" for line in t.split("\n")) + "\r\n */\r\nint main") for n, t in texts]
    texts += [("MIT", "A title\nReleased under the MIT License\nand more text without a stop")]
    found = {r["id"]: r["licenses"] for r in licenses.license_scan(docs((i, t) for i, (_, t) in enumerate(texts))).collect()}
    assert found == {i: [n] for i, (n, _) in enumerate(texts)}


def test_replies_follow_their_quotations(spark, monkeypatch):
    monkeypatch.setattr(threads, "STRETCH", 2)
    table = [
        (1, 0, "user", "Where is the key?"), (1, 1, "assistant", "On the table.\nOr the shelf."), (1, 2, "user", "Thanks"),
        (1, 3, "assistant", "> where is THE key\nAlso look outside."), (1, 4, "user", "> > Where is the key?\n> Also look outside.\nFound it."),
        (1, 5, "user", "> never said\nWhat?"), (2, 0, None, None), (2, 0, None, None), (None, 1, "user", "alone"), (3, None, "user", "> x"),
    ]
    df = spark.createDataFrame([(*r, 7) for r in table], "conv_id long, turn long, role string, text string, branch int")
    found = {(r["conversation"], r["turn"]): (r["text"], r["quote_levels"], r["reply_to"], r["linked"], r["branch"]) for r in threads.reply_order(df).collect()}
    assert found == {
        (1, 0): ("Where is the key?", 0, None, False, None), (1, 1): ("On the table.\nOr the shelf.", 0, 0, False, None),
        (1, 2): ("Thanks", 0, 1, False, None), (1, 3): ("Also look outside.", 1, 0, True, 3), (1, 4): ("Found it.", 2, 3, True, 3),
        (1, 5): ("What?", 1, 4, False, 3), (2, 0): ("", 0, None, False, None), (None, 1): ("alone", 0, None, False, None),
        (3, None): ("", 1, None, False, None),
    }


def test_replies_quote_parts_of_several_messages(spark):
    table = [
        (0, "The key is on the table. Take it with you.\nLock the door\nand call me"), (1, "Which door do you mean? Both are open."), (2, "Fine."), (3, "Take it with you."),
        (4, "> Lock the door\nDone.\n> Both are\n> open.\nNot any more."), (5, "Good."), (6, ">> the key is on the table.\n>> Take it with you.\nIt is gone."),
        (7, "> Lock the door\n> and call me\n> > Which door do you mean?\nNo."),
    ]
    df = spark.createDataFrame([(1, i, "user", t) for i, t in table], "conv_id long, turn long, role string, text string")
    found = {r["turn"]: (r["text"], r["reply_to"], r["linked"], [tuple(q) for q in r["quotes"]]) for r in threads.reply_order(df).collect()}
    assert found[4] == ("Done.\nNot any more.", 1, True, [(1, 0), (1, 1)])
    assert found[5] == ("Good.", 4, False, [])
    assert found[6] == ("It is gone.", 0, True, [(2, 0)])
    assert found[7] == ("No.", 0, True, [(1, 0), (2, 1)])


def test_one_row_of_each_group_of_near_duplicates_stays(spark, docs, rows):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    pick = random.Random(6)
    first, second, third = (" ".join(str(pick.random()) for _ in range(60)) for _ in range(3))
    table = [(1, first), (1, first), (1, first + " end"), (2, first), (None, second), (None, second), (None, second + " end"), (3, third), (3, None)]
    kept = rows(corpus_pipeline.drop_near_duplicates(spark, docs(table), "").select("doc_id", F.substring("text", 1, 20)))
    assert kept == {(1, first[:20]): 1, (None, second[:20]): 1, (3, third[:20]): 1, (3, None): 1}


def test_stages_return_columns_of_any_name(spark):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    pick = random.Random(7)
    names = ["id", "_row", "row", "key", "n_removed", "component", "own_id", "others", "left_over", "template"]
    table = [(" ".join(str(pick.random()) for _ in range(40)), i, *[f"{n} {i}" for n in names]) for i in range(6)]
    docs = spark.createDataFrame(table, ", ".join(f"{n} string" for n in ["text", "doc_id", *names]).replace("doc_id string", "doc_id long"))
    for name, stage in corpus_pipeline.STAGES[1:-1]:
        kept = stage(spark, docs, "")
        assert kept.columns == docs.columns and sorted(map(tuple, kept.collect())) == sorted(table), name


def test_pipeline_stages_keep_clean_documents(spark, data_dir):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    folder = str(data_dir / "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs.count(), corpus_pipeline.saved(stage(spark, docs, folder), "test-stage")
        assert docs.columns == columns and 0.7 * before < docs.count() <= before, name
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert {r[0] for r in packed.select("doc_id").collect()} == {r[0] for r in docs.select("doc_id").collect()}
