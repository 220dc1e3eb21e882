import numpy as np
import pytest

from cohortkit.llm.licences import fit_licences
from cohortkit.runtime import local_frame
from tests.llm.texts import (
    DOCUMENT_SCHEMA,
    BLANK_TEXTS,
    TextGenerator,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal

# Realistic licence notices that differ from the templates. The copyright holders are fictional.
NOTICES = {
    "This project is licensed under the terms of the MIT license.": "MIT",
    "# Permission is hereby granted, free of charge, to any person obtaining a copy\n"
    '# of this software and associated documentation files (the "Software"), to deal\n'
    "# in the Software without restriction, including without limitation the rights": "MIT",
    ' * Licensed under the Apache License, Version 2.0 (the "License");': "Apache",
    "// SPDX-License-Identifier: BSD-3-Clause": "BSD",
    "You can redistribute it under the terms of the GNU General Public License as published.": "GPL",
    "You can redistribute it under the terms of the GNU Lesser General Public License as published.": "LGPL",
    "WIDGET IS RELEASED UNDER THE GNU AFFERO GENERAL PUBLIC LICENSE V3": "AGPL",
    "Text is available under the Creative Commons Attribution-ShareAlike License 4.0.": "CC-BY-SA",
    "Photo by A. Nobody, licensed under CC BY-NC 2.0": "CC-BY-NC",
    "Photo by A. Nobody, licensed under CC BY 4.0": "CC-BY",
    "© 2031 Example Widgets Ltd. All Rights Reserved.": "proprietary",
}


@pytest.fixture(scope="module")
def model(spark):
    text_generator = TextGenerator(seed=7)
    texts = [text_generator.prose(80) for _ in range(600)] + [
        "All rights reserved.",
        "Released under the MIT License.",
    ] * 50
    return fit_licences(
        local_frame(spark, enumerate([*texts, *BLANK_TEXTS]), DOCUMENT_SCHEMA)
    )


def test_detects_and_confirms_held_out_notices(model, docs_of, writer):
    texts = [f"{writer.prose(90)}\n{notice}\n{writer.prose(40)}" for notice in NOTICES]
    actual = model.scan(docs_of(list(enumerate(texts)))).select(
        "doc_id", "licence", "families"
    )
    assert_rows_equal(
        actual,
        [(doc_id, family, [family]) for doc_id, family in enumerate(NOTICES.values())],
    )


def test_confirms_no_family_for_prose_or_unsupported_licences(model, docs_of, writer):
    texts = [
        "Released under the Frobnicator License.",
        "Licensed under the Eclipse Public License 1.0",
        "She studied at MIT and never had a license.",
        "Er kam mit dem Zug.",
        "All the rights of the general public are reserved for later.",
        *(writer.prose(300) for _ in range(100)),
    ]
    actual = model.scan(docs_of(list(enumerate(texts))))
    assert (
        actual.where(
            "size(families) > 0 OR doc_id >= 5 AND licence IS NOT NULL"
        ).collect()
        == []
    )


def test_unknown_class_has_low_brier_score(model):
    text_generator = TextGenerator(seed=9)
    notices = [notice for notice in NOTICES if "\n" not in notice]
    paragraphs = [" ".join(text_generator.words(30)) for _ in range(300)] + notices
    unknown_probs = model.probabilities([text.encode() for text in paragraphs])[:, -1]
    assert np.mean((unknown_probs - (np.arange(len(paragraphs)) < 300)) ** 2) < 0.005


def test_prediction_without_template_match_is_unknown(model, docs_of):
    row = model.scan(
        docs_of(
            {
                1: "first line\nPermission is hereby granted, free of charge, to any person"
            }
        )
    ).first()
    assert (row.licence, row.families) == ("unknown", [])
    assert [
        (notice.paragraph, notice.family, notice.confirmed) for notice in row.notices
    ] == [(1, "MIT", False)]


def test_handles_edge_case_rows_and_multiple_notices(model, docs_of, writer):
    multi_notice_text = f"Released under the MIT License.\n{writer.prose(150_000)}\nAll rights reserved."
    rows = [
        *enumerate(BLANK_TEXTS),
        (None, multi_notice_text),
        *[(4, "All rights reserved")] * 2,
    ]
    actual = model.scan(
        with_conflicting_columns(docs_of(rows), "notices", "licence")
    ).select("doc_id", "families", "row")
    expected = [
        (0, []),
        (1, []),
        (2, []),
        (None, ["MIT", "proprietary"]),
        *[(4, ["proprietary"])] * 2,
    ]
    assert_rows_equal(actual, [(*row, "own row") for row in expected])


def test_fit_on_empty_corpus_returns_usable_model(docs_of):
    model = fit_licences(docs_of({}))
    assert model.scan(docs_of({})).collect() == []
    assert (
        model.scan(docs_of({1: "Released under the MIT License."})).first().licence
        == "MIT"
    )
