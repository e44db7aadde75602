import re
import textwrap
from random import Random

import pytest

from balancete.llm.license_templates import ALL_RIGHTS_RESERVED, LICENSE_TEMPLATES
from balancete.llm.licenses import scan_licenses
from tests.llm.corpora import documents, generate_prose


def bigrams(text):
    words = re.findall(r"[^\W_]+", text.lower().replace("licenc", "licens"))
    return set(zip(words, words[1:]))


def match_without_pruning(text, threshold):
    delimiters = (r"\n[^\w\n]*\n", r"\n", r"[.!?]\s|\n", r"[.!?]\s")
    templates = [
        (name, bigrams(template))
        for name, texts in LICENSE_TEMPLATES.items()
        for template in texts
    ]
    best_scores = {}
    for segment in map(
        bigrams,
        [text, *(part for pattern in delimiters for part in re.split(pattern, text))],
    ):
        neg_dice, name = min(
            (-2 * len(segment & template) / (len(segment) + len(template)), name)
            for name, template in templates
        )
        if -neg_dice >= threshold:
            best_scores[name] = max(best_scores.get(name, 0), -neg_dice)
    return sorted(best_scores.items(), key=lambda match: (-match[1], match[0]))


@pytest.mark.parametrize("threshold", [0.5, 0.75, 1.0])
def test_pruning_preserves_all_matches(spark, threshold):
    rng, texts = Random(1), []
    for template in [
        variant for variants in LICENSE_TEMPLATES.values() for variant in variants
    ] * 2:
        # Drop words at random so that scores fall on both sides of the threshold.
        drop_rate = rng.choice([0, 0.05, 0.2])
        notice = " ".join(
            word for word in template.split(" ") if rng.random() >= drop_rate
        )
        texts.append(
            rng.choice(["\n", "\n\n", " "]).join(
                [generate_prose(len(texts), 9), notice]
            )
        )
    actual = (
        scan_licenses(documents(spark, texts), threshold=threshold)
        .sort("doc_id")
        .collect()
    )
    assert [row.matches for row in actual] == [
        match_without_pruning(t, threshold) for t in texts
    ]


def test_detects_notices_at_any_position(spark):
    header = "".join(
        f"# {line}\n" for line in LICENSE_TEMPLATES["Apache-2.0"][1].split("\n")
    )
    expected = {
        None: None,
        "": None,
        f"{generate_prose(1)} He studied at MIT and lost his license under the bridge.": None,
        f"{generate_prose(2, lines=500)}\nRELEASED under the MIT licence!": "MIT",
        f"{generate_prose(3)} Licensed under CC BY-NC 4.0. {generate_prose(4)}": "CC-BY-NC-4.0",
        f"# A tool\n{header}{generate_prose(5)}": "Apache-2.0",
        "Copyright 2020 Someone\n"
        + LICENSE_TEMPLATES["BSD-3-Clause"][1]: "BSD-3-Clause",
        "Licensed under the GNU General Public License": "GPL-2.0",
    }
    actual = scan_licenses(documents(spark, list(expected))).sort("doc_id").collect()
    assert [row.license for row in actual] == list(expected.values())


def test_detects_version_in_headings_spdx_tags_and_wrapped_notices(spark):
    wrapped = textwrap.fill(
        f"{generate_prose(1)} {LICENSE_TEMPLATES['LGPL-2.0'][2]} {generate_prose(2)}",
        50,
    )
    expected = {
        wrapped: "LGPL-2.0",
        f"GNU LESSER GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007\n\n{generate_prose(3)}": "LGPL-3.0",
        "// SPDX-License-Identifier: GPL-2.0-or-later\nint main();": "GPL-2.0",
        "// SPDX-License-Identifier: EPL-2.0": None,
        "Licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported": "CC-BY-SA-3.0",
    }
    actual = scan_licenses(documents(spark, list(expected))).sort("doc_id").collect()
    assert [row.license for row in actual] == list(expected.values())


def test_license_grant_takes_precedence_over_all_rights_reserved(spark):
    reserved = "Copyright 2020 Someone.\nAll rights reserved.\n"
    grant = LICENSE_TEMPLATES["BSD-3-Clause"][1].replace(
        "the copyright holder", "Someone"
    )
    docs = documents(spark, [reserved, reserved + grant])
    without_grant, with_grant = scan_licenses(docs).sort("doc_id").collect()
    assert (without_grant.license, with_grant.license) == (
        ALL_RIGHTS_RESERVED,
        "BSD-3-Clause",
    )
    assert with_grant.dice < 1 and (ALL_RIGHTS_RESERVED, 1) in with_grant.matches
