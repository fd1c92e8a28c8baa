"""Display names and translations of template names, on invented names."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shelfwise.functions.names import display_name, translation_rows

CASES = [
    ('{"en_US":"Bolt","fr_FR":"Boulon"}', "Bolt"),
    ('{"fr_FR":"Ecrou","de_DE":"Mutter"}', "Mutter"),
    ('{"de_DE":"Feder","en_US":""}', "Feder"),
    ("{}", ""),
    ("Plain", "Plain"),
    ('{"en_US":"","fr_FR":"Vis"}', ""),
    ('{"es_419":"Perno","fr_FR":"Goujon"}', "Goujon"),
    ('{"en_US":null}', None),
    (None, None),
    ('{"en_US":"  "}', "  "),
    ('  {"en_US": "Padded"}', "Padded"),
    ('{"de_DE":"Stra\\u00dfe"}', "Straße"),
    ('{"it":"Vite","en_US":""}', "Vite"),
    ('{"fr_FR":null,"de_DE":"Mutter"}', "Mutter"),
    ("{not json", "{not json"),
    ('"quoted text"', '"quoted text"'),
    ("  BOLT  ", "  BOLT  "),
    ('{"en_US":"Box"} (old)', '{"en_US":"Box"} (old)'),
    ("{'en_US': 'Box'}", "{'en_US': 'Box'}"),
    ('\n{"en_US":"Box"}', "Box"),
    ('{"en_US":5,"a":"x"}', "x"),
    ('{"en_US":"Box"}]', '{"en_US":"Box"}]'),
    ('{"en_US":"Box"}] old', '{"en_US":"Box"}] old'),
    ('{"en_US":"Box"}}', '{"en_US":"Box"}}'),
    ('{"en_US":"Box"},{"en_US":"Lid"}', '{"en_US":"Box"},{"en_US":"Lid"}'),
]


@pytest.mark.parametrize("stored,shown", CASES)
def test_display_name(spark, stored, shown):
    df = spark.createDataFrame([(stored,)], "name string")
    assert df.select(display_name(F.col("name")).alias("d")).first()["d"] == shown


def test_translation_rows(spark):
    df = spark.createDataFrame(
        [(1, '{"en_US":"Bolt","fr_FR":null}'), (2, "Plain"), (3, "{}"), (4, None)], "id bigint, name string"
    )
    rows = df.select("id", F.inline(translation_rows(F.col("name")))).collect()
    got = sorted((r.id, r.locale or "", r.text) for r in rows)
    assert got == [(1, "en_US", "Bolt"), (1, "fr_FR", None), (2, "", "Plain")]


def test_a_repeated_locale_gives_one_row(spark):
    df = spark.createDataFrame([('{"en_US":"Nut","en_US":"Bolt"}',)], "name string")
    assert df.select(F.inline(translation_rows(F.col("name")))).count() == 1
