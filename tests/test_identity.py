"""Tests for record linkage: matching case numbers that belong to the same person."""

import itertools
import random
from collections import defaultdict
from datetime import date, timedelta
from pathlib import Path

from pyspark.sql.functions import col, explode, lit

from hearthline import jobs
from hearthline.functions.names import given_name, extract_given_name_aliases, surname
from hearthline.operators import skew
from hearthline.plans.identity import evidence
from hearthline.sources.store import read_published
from tests.support.compare import assert_same_rows, run_sql
from tests.support.folders import run_on_all_datasets
from tests.support.reads import get_shuffle_write_bytes
from tests.support.spelling import edit_distance
from tests.support.tables import write_tables

# In the synthetic population, a duplicate's case number is the original case number plus this offset.
ALIAS_ID_OFFSET = 100_000


def generate_population(num_households: int) -> tuple[list[dict], list[dict]]:
    """Generate synthetic shelter and pool rows. About 10% of people get a near-duplicate record."""
    rng = random.Random(5)

    def generate_name(num_syllables: int) -> str:
        return "".join(
            rng.choice("bdklmnrstv") + rng.choice("aeiou") for _ in range(num_syllables)
        ).title()

    given_names = [generate_name(3) for _ in range(300)]
    shelter = []
    pool = []
    case_numbers = itertools.count()
    for household_id in range(num_households):
        last_name = generate_name(3)
        race = rng.choice(["Group A", "Group B", "Group C"])
        for first_name in rng.sample(given_names, rng.choice([1, 1, 2, 4])):
            row = {
                "case_number": next(case_numbers),
                "client_name": f"{last_name}, {first_name}",
                "family_name": f"{last_name} {household_id}",
                "dob": date(1950, 1, 1) + timedelta(rng.randrange(25_000)),
                "gender": rng.choice(["Man", "Woman"]),
                "race": race,
                "race_ethnicity": race,
            }
            shelter.append(row)
            if rng.random() < 0.1:
                variants = [
                    (shelter, {"client_name": f"{last_name}x, {first_name}"}),
                    (
                        shelter,
                        {
                            "client_name": f" {last_name.upper()},  {first_name.replace('e', 'é')}"
                        },
                    ),
                    (shelter, {"dob": row["dob"] + timedelta(10)}),
                    (shelter, {"family_name": None}),
                    (pool, {}),
                ]
                extract, overrides = rng.choice(variants)
                extract.append(
                    {
                        **row,
                        **overrides,
                        "case_number": row["case_number"] + ALIAS_ID_OFFSET,
                    }
                )
    return shelter, pool


@run_on_all_datasets
def test_similar_pairs_match_brute_force_comparison(spark, data_dir):
    known_dob_sql = "SELECT dob, case_number, client_name FROM shelter_extract WHERE dob <> '1900-01-01'"
    identities_by_dob = defaultdict(set)
    for dob, case_number, name in run_sql(known_dob_sql, data_dir).fetchall():
        if case_number is not None and name and name.strip(" "):
            identities_by_dob[dob].add((case_number, name.lower().replace(" ", "")))
    distances_by_pair = defaultdict(list)
    for identities in identities_by_dob.values():
        for (left_id, left_name), (right_id, right_name) in itertools.combinations(
            sorted(identities), 2
        ):
            if left_id != right_id:
                distances_by_pair[left_id, right_id].append(
                    edit_distance(left_name, right_name)
                )
    expected = [
        (*pair, min(distances))
        for pair, distances in distances_by_pair.items()
        if min(distances) <= 2
    ]
    assert_same_rows(jobs.similar_client_pairs(spark, data_dir), expected)


def test_linkage_finds_duplicates_without_merging_relatives(spark, tmp_path):
    shelter, pool = generate_population(1_500)
    data_dir = write_tables(
        tmp_path / "in",
        shelter_extract=shelter,
        pool_extract=pool,
        assessment_extract=pool[:5],
    )
    linked_rows = jobs.probabilistic_client_linkage(
        spark, data_dir, output=str(tmp_path / "out")
    ).collect()
    assert len(linked_rows) == len(shelter) + len(pool)

    merged_rows = [row for row in linked_rows if row.person_id != row.case_number]
    true_positives = [
        row for row in merged_rows if row.case_number == row.person_id + ALIAS_ID_OFFSET
    ]
    assert len(true_positives) >= 0.99 * len(merged_rows)
    assert len(true_positives) >= 0.95 * sum(
        row.case_number >= ALIAS_ID_OFFSET for row in linked_rows
    )
    assert all(
        (row.match_probability is None) == (row.case_numbers == 1)
        for row in linked_rows
    )
    weights = {
        row.field: row
        for row in read_published(spark, f"{tmp_path}/out/match_weights").collect()
    }
    assert weights["dob"].agreement_weight > weights["given_name"].agreement_weight
    assert (
        weights["given_name"].agreement_weight
        > weights["demographics"].agreement_weight
        > 0
    )


@run_on_all_datasets
def test_linkage_returns_one_row_per_client(spark, data_dir):
    clients_sql = " UNION ".join(
        f"SELECT case_number FROM {name}_extract WHERE case_number IS NOT NULL"
        for name in ("shelter", "pool", "assessment")
    )
    linked_df = jobs.probabilistic_client_linkage(spark, data_dir)
    assert_same_rows(
        linked_df.select("case_number"), run_sql(clients_sql, data_dir).fetchall()
    )


def test_name_parsing_ignores_case_diacritics_nicknames_and_aliases(spark):
    # Synthetic spelling variants of the same name.
    spellings = [
        "Ørn-Vale, Zoé",
        " ORN VALE,  Zoe\u0301 ",
        'Ornvale, Zoe "Zed"',
        "Ornvale Zoe\nalso known as Z, V",
    ]
    names_df = spark.range(1).select(explode(lit(spellings)).alias("name"))
    assert set(
        names_df.select(surname(col("name")), given_name(col("name"))).collect()
    ) == {("ornvale", "zoe")}
    alias_rows = names_df.select(extract_given_name_aliases(col("name"))).collect()
    assert [aliases for (aliases,) in alias_rows] == [[], [], ["zed"], ["v"]]


def test_linkage_matches_former_names_typos_aliases_and_family_ids_but_not_shared_case_numbers(
    spark, tmp_path
):
    shelter, pool = generate_population(1_500)
    original_rows = [row for row in shelter if row["case_number"] < ALIAS_ID_OFFSET]
    variant_by_id = {}
    for i, row in enumerate(original_rows[:200]):
        last_name, first_name = row["client_name"].split(", ")
        renamed = {
            "client_name": f"Newname, Other{first_name}",
            "family_name": f"New {i}",
            "start_date": date.max,
        }
        variants = [
            [{}, renamed],
            [{"client_name": f"{last_name}q, {first_name}q", "family_name": None}],
            [
                {
                    "client_name": f"{last_name}, Other{first_name}\nalso known as Zed / {first_name}",
                    "family_name": None,
                }
            ],
            [
                {
                    "client_name": f"Married, {first_name}",
                    "family_name": None,
                    "gender": None,
                    "family_id": i,
                }
            ],
        ][i % 4]
        row["family_id"] = i
        variant_by_id[row["case_number"] + 2 * ALIAS_ID_OFFSET] = i % 4
        shelter += [
            {**row, "family_id": None, **overrides, "case_number": max(variant_by_id)}
            for overrides in variants
        ]
    # One case number is shared by many different named people, and two are shared by unnamed people.
    shelter += [{**row, "case_number": -1} for row in original_rows[300:400]]
    unnamed = {"client_name": "Walk-In, Unnamed", "family_name": "Walk-In", "dob": None}
    shelter += [
        {**row, **unnamed, "case_number": case_id}
        for row in original_rows[400:500]
        for case_id in (-2, -3)
    ]

    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"), "hearthline")
    existing_paths = set(checkpoint_dir.glob("*"))
    data_dir = write_tables(
        tmp_path / "in",
        shelter_extract=shelter,
        pool_extract=pool,
        assessment_extract=[],
    )
    linked_rows = jobs.probabilistic_client_linkage(
        spark, data_dir, output=str(tmp_path / "out")
    ).collect()
    person_ids = {row.case_number: row.person_id for row in linked_rows}
    matched_variants = [
        variant
        for case_id, variant in variant_by_id.items()
        if person_ids[case_id] == case_id % ALIAS_ID_OFFSET
    ]
    assert [matched_variants.count(variant) for variant in range(4)] == [50] * 4
    assert [person_ids[case_id] for case_id in (-1, -2, -3)] == [-1, -2, -3]
    assert sum(
        case_id % ALIAS_ID_OFFSET != person_ids[case_id]
        for case_id in person_ids
        if case_id >= 0
    ) <= 0.01 * len(matched_variants)
    assert {
        path.name.rpartition("-")[0]
        for path in set(checkpoint_dir.glob("*")) - existing_paths
    } == {"components", "members"}


def test_linkage_matches_clients_with_tied_records_without_merging_different_people(
    spark, tmp_path
):
    shelter, pool = generate_population(1_500)
    original_rows = [row for row in shelter if row["case_number"] < ALIAS_ID_OFFSET]
    # Each synthetic duplicate has two rows: an exact copy, and one with typos in the given name and birth date.
    for row in original_rows[:30]:
        typos = {
            "client_name": row["client_name"] + "z",
            "dob": row["dob"] + timedelta(10),
        }
        shelter += [
            {
                **row,
                **overrides,
                "case_number": row["case_number"] + 2 * ALIAS_ID_OFFSET,
            }
            for overrides in ({}, typos)
        ]
    unrelated_pairs = list(zip(original_rows[100:120], original_rows[200:220]))
    shelter += [
        {**row, "case_number": 3 * ALIAS_ID_OFFSET + i}
        for i, pair in enumerate(unrelated_pairs)
        for row in pair
    ]

    data_dir = write_tables(
        tmp_path / "in",
        shelter_extract=shelter,
        pool_extract=pool,
        assessment_extract=[],
    )
    linked_rows = jobs.probabilistic_client_linkage(
        spark, data_dir, output=str(tmp_path / "out")
    ).collect()
    person_ids = {row.case_number: row.person_id for row in linked_rows}
    assert all(
        person_ids[row["case_number"] + 2 * ALIAS_ID_OFFSET] == row["case_number"]
        for row in original_rows[:30]
    )
    assert all(
        person_ids[left["case_number"]] != person_ids[right["case_number"]]
        for left, right in unrelated_pairs
    )


def test_shared_case_numbers_are_reported_using_configured_threshold(spark, tmp_path):
    # Three synthetic people share one case number.
    names = ["Ames, Jo", "Bry, Kit", "Cole, Lu"]
    rows = [
        {"case_number": 1, "client_name": name, "dob": date(1980 + i, 1, 1)}
        for i, name in enumerate(names)
    ]
    rows.append({**rows[0], "case_number": 2})
    data_dir = write_tables(
        tmp_path / "in", shelter_extract=rows, pool_extract=[], assessment_extract=[]
    )
    jobs.probabilistic_client_linkage(
        spark, data_dir, output=str(tmp_path), many_values=3
    )
    assert read_published(spark, f"{tmp_path}/shared_numbers").collect() == [
        (1, 3, 3, 3)
    ]


def test_linkage_shuffle_bytes_per_row_are_bounded(spark, tmp_path):
    shelter, pool = generate_population(4_000)
    data_dir = write_tables(
        tmp_path / "in",
        shelter_extract=shelter,
        pool_extract=pool,
        assessment_extract=[],
    )
    bytes_before = get_shuffle_write_bytes(spark)
    jobs.probabilistic_client_linkage(spark, data_dir).collect()
    assert (
        0
        < (get_shuffle_write_bytes(spark) - bytes_before) / (len(shelter) + len(pool))
        < 600
    )


def test_linkage_is_unchanged_with_hot_keys_and_exceeded_broadcast_limit(
    spark, tmp_path, monkeypatch
):
    shelter, pool = generate_population(1_000)
    # Synthetic data entry errors: rows with another person's case number, and one case number shared by many people.
    shelter += [
        {**row, "case_number": row["case_number"] % ALIAS_ID_OFFSET // 3}
        for row in shelter[:900]
    ]
    shelter += [{**row, "case_number": -1} for row in shelter[:200]]
    data_dir = write_tables(
        tmp_path / "in",
        shelter_extract=shelter * 8,
        pool_extract=pool,
        assessment_extract=[],
    )
    expected = jobs.probabilistic_client_linkage(
        spark, data_dir, output=f"{tmp_path}/usual"
    ).collect()
    assert sum(row.case_numbers > 1 for row in expected) > 200

    monkeypatch.setattr(evidence, "MAX_LISTED_ROWS", 1)
    monkeypatch.setattr(skew, "MAX_GATHERED_ROWS", 1)
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 400)
    assert_same_rows(
        jobs.probabilistic_client_linkage(spark, data_dir, output=f"{tmp_path}/hot"),
        expected,
    )
    for table in ("shared_numbers", "match_weights"):
        assert_same_rows(
            *(
                read_published(spark, f"{tmp_path}/{run}/{table}")
                for run in ("hot", "usual")
            )
        )
