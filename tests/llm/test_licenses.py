import math
import random
import re
import textwrap
from collections import Counter
from pathlib import Path

import pytest

from corate.llm.license_templates import CLOSING_PARAGRAPHS, PARAGRAPHS, RIGHTS_RESERVED
from corate.llm.licenses import UNRECOGNISED, scan_licenses
from tests.llm.corpora import generate_text, uses_python_udf, table

FILES_SCHEMA = "path string, text string"


def scan(spark, files, **options):
    result_df = scan_licenses(table(spark, files, FILES_SCHEMA), **options)
    assert not uses_python_udf(result_df)
    return result_df.collect()


def as_comment(paragraph):
    # The copyright holder is fictional.
    header = f"Copyright 2020 A. Author. All rights reserved.\n\n{textwrap.fill(paragraph, 60)}\n\n"
    return textwrap.indent(header, "# ")


def test_distinguishes_standard_headers_of_similar_licenses(spark):
    rng = random.Random(0)
    files = [
        (spdx_id, as_comment(texts[0]) + generate_text(rng, 200))
        for spdx_id, texts in PARAGRAPHS.items()
    ]
    files += [(None, generate_text(rng, 50)) for _ in range(50)]
    assert [
        (row.path, row.license) for row in scan(spark, files) if row.license != row.path
    ] == []


def test_files_inherit_from_nearest_license_file(spark):
    rng = random.Random(1)
    long_text_with_notice = f"{generate_text(rng, 100_000)}\nLicenced under the Apache Licence, version 2.0.\n{generate_text(rng, 20)}"
    expected = {
        ("LICENSE", PARAGRAPHS["MIT"][0]): ("MIT", "own", "LICENSE"),
        ("top.py", None): ("MIT", "inherited", "LICENSE"),
        ("a/b/c/deep.py", "You need a licence to fish here."): (
            "MIT",
            "inherited",
            "LICENSE",
        ),
        ("a/own.py", long_text_with_notice): ("Apache-2.0", "own", "a/own.py"),
        ("lib/COPYING.txt", PARAGRAPHS["GPL-2.0"][0]): (
            "GPL-2.0",
            "own",
            "lib/COPYING.txt",
        ),
        ("lib/LICENSE-ISC", PARAGRAPHS["ISC"][0]): ("ISC", "own", "lib/LICENSE-ISC"),
        ("./lib//x/y.py", ""): ("GPL-2.0", "inherited", "lib/COPYING.txt"),
        ("library/license.py", ""): ("MIT", "inherited", "LICENSE"),
        ("lib/closed.py", "All rights reserved"): (
            RIGHTS_RESERVED,
            "own",
            "lib/closed.py",
        ),
        ("lib/vendor/licence.md", "Ask us first."): (
            UNRECOGNISED,
            "own",
            "lib/vendor/licence.md",
        ),
        ("lib/vendor/z.py", "code"): (
            UNRECOGNISED,
            "inherited",
            "lib/vendor/licence.md",
        ),
        (None, "nowhere"): (None, None, None),
    }
    actual = scan(spark, [*expected, *expected])
    assert len(actual) == 2 * len(expected)
    for row in actual:
        assert (row.license, row.license_origin, row.license_path) == expected[
            row.path, row.text
        ], row.path


def test_does_not_misclassify_license_variants_or_negated_notices(spark):
    mit = f"Copyright (c) 2020 A. Author\n\n{PARAGRAPHS['MIT'][0]}\n\n{CLOSING_PARAGRAPHS['MIT']}"
    # The notices and extra conditions are synthetic, and none follows the wording of a template.
    notices = {
        "These photos are licensed under CC BY-NC-SA 4.0": "CC-BY-NC-SA-4.0",
        "The text is licensed under CC BY-ND 4.0": "CC-BY-ND-4.0",
        "This work is licensed under CC BY-SA 3.0": UNRECOGNISED,
        "It is released under the terms of the MIT license.": "MIT",
        "Not licensed under the MIT License.": UNRECOGNISED,
        "# This work is not\n# licensed under the MIT License.": UNRECOGNISED,
        "This work is licensed under the Foo License.": UNRECOGNISED,
        "Distributed under the GNU Lesser General Public License (LGPL), version 2.1.": "LGPL-2.1",
        "Licensed under the Apache License, Version 1.1.": UNRECOGNISED,
    }
    license_files = {
        mit: "MIT",
        f"{mit} Not for sale.": UNRECOGNISED,
        f"{mit} Non-commercial use only.": UNRECOGNISED,
    }
    files = [(None, text) for text in notices] + [
        (f"{n}/LICENSE", text) for n, text in enumerate(license_files)
    ]
    filler_files = [(None, generate_text(random.Random(n), 5)) for n in range(1000)]
    assert {
        row.text: row.license
        for row in scan(spark, files + filler_files)
        if row.license
    } == notices | license_files


def test_system_license_texts_map_to_spdx_id_or_unrecognised(spark):
    licenses_dir = Path("/usr/share/common-licenses")
    if not licenses_dir.is_dir():
        pytest.skip("This system has no folder of licence texts.")
    id_overrides = {"Artistic": UNRECOGNISED, "BSD": "BSD-3-Clause"}
    texts = {
        path.name: path.read_text()
        for path in licenses_dir.iterdir()
        if not path.is_symlink()
    }
    actual = {
        row.path: row.license
        for row in scan(
            spark, [(f"{name}/LICENSE", text) for name, text in texts.items()]
        )
    }
    assert actual == {
        f"{name}/LICENSE": id_overrides.get(name, name if "." in name else f"{name}.0")
        for name in texts
    }


def test_matches_templates_without_legal_keywords(spark):
    actual = scan(
        spark,
        [("a", "Hi.\nDo as you please"), ("b", "Do come")],
        templates=[("Free", "Do as you please.")],
    )
    assert sorted((row.path, row.license) for row in actual) == [
        ("a", "Free"),
        ("b", None),
    ]


def test_license_similarity_matches_tf_idf_cosine(spark):
    texts = ["open open license for all", "all for one", "open door", "one more"]
    doc_freqs = Counter(term for text in texts for term in set(text.split()))

    def compute_tf_idf(text):
        counts = Counter(re.findall(r"\w+", text))
        return {
            term: (1 + math.log(tf)) * (1 + math.log(5 / (1 + doc_freqs[term])))
            for term, tf in counts.items()
        }

    def cosine_similarity(text):
        doc_vector = compute_tf_idf(text)
        template_vector = compute_tf_idf("an open license")
        dot_product = sum(
            doc_vector[term] * template_vector.get(term, 0) for term in doc_vector
        )
        return (
            dot_product
            / math.hypot(*doc_vector.values())
            / math.hypot(*template_vector.values())
        )

    actual = scan(
        spark,
        [("file", text) for text in texts],
        templates=[("Open", "An open license")],
        threshold=0.1,
    )
    expected = {
        text: cosine_similarity(text)
        for text in texts
        if cosine_similarity(text) >= 0.1
    }
    assert {
        row.text: row.license_similarity for row in actual if row.license
    } == pytest.approx(expected, abs=1e-6)
