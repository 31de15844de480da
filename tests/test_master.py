"""Tests for master records: Python reference parity and ID stability. Customers are synthetic."""

from collections import defaultdict
from itertools import combinations

import pytest

from cupel.errors import IncompleteErasureError
from cupel.plans.customers import SILVER_VALUE_COLUMNS
from cupel.plans.identity.master import (
    MASTER_LAYER,
    MASTER_TABLE,
    customer_master_job,
    refresh_masters,
    find_duplicate_links,
)
from cupel.plans.privacy.erasure import erase_customers
from cupel.sources.table_set import TableSet
from cupel.streaming.edits import stream_contact_changes
from tests.support import (
    SimulatedCrash,
    at,
    make_df,
    physical_plan,
    records,
    stop_at_publish,
    collect_sorted,
    write_tables,
)


def within(a, b, max_edits):
    prefix_length = next(
        (i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))
    )
    a, b = a[prefix_length:], b[prefix_length:]
    suffix_pairs = ((a[1:], b), (a, b[1:]), (a[1:], b[1:]))
    return a == b or (
        max_edits > 0 and any(within(*pair, max_edits - 1) for pair in suffix_pairs)
    )


def reference_master_lookup(silver_rows, previous_ids):
    rows_by_id = {row["customer_id"]: row for row in silver_rows}
    keys_by_contact = defaultdict(list)
    cluster_by_id = {key: frozenset([key]) for key in rows_by_id}
    for key, row in rows_by_id.items():
        for column in ("email", "phone", "address"):
            keys_by_contact[column, row[column].lower()].append(key)
    for (_, value), keys in keys_by_contact.items():
        is_linkable = len(keys) <= 20 and value not in ("", "unknown")
        for a, b in combinations(keys if is_linkable else [], 2):
            names = [rows_by_id[key]["full_name"].lower() for key in (a, b)]
            if "unknown" not in " ".join(names) and within(*names, 2):
                merged_cluster = cluster_by_id[a] | cluster_by_id[b]
                cluster_by_id.update(dict.fromkeys(merged_cluster, merged_cluster))
    cluster_by_master = {
        previous_ids[key]: cluster_by_id[key]
        for key in sorted(previous_ids.keys() & rows_by_id, reverse=True)
    }
    inherited_ids = {
        cluster_by_master[master_id]: master_id
        for master_id in sorted(cluster_by_master, reverse=True)
    }
    return sorted(
        (
            key,
            inherited_ids.get(cluster, min(cluster)),
            previous_ids.get(key),
            len(cluster),
            survivor_id,
        )
        for key, cluster in cluster_by_id.items()
        for survivor_id in [
            max(sorted(cluster), key=lambda member: rows_by_id[member]["created_at"])
        ]
    )


def person(key, full_name, year=2020, **overrides):
    base_fields = {
        "customer_id": key,
        "full_name": full_name,
        "created_at": at(f"{year}-01-01"),
    }
    return dict.fromkeys(SILVER_VALUE_COLUMNS, "Unknown") | base_fields | overrides


def people(spark, *clusters):
    rows = [
        person(key, "Ann Lee", phone=str(n))
        for n, keys in enumerate(clusters)
        for key in keys
    ]
    return make_df(spark, rows, "prior_silver")


def stored(store):
    return {
        name: collect_sorted(df)
        for name, df in TableSet(store, MASTER_LAYER).read().items()
    }


def test_clustering_handles_transitive_links_frequent_contacts_and_unknown_names(
    spark, store
):
    chained_rows = [
        person(
            n,
            "Bo " + "x" * n,
            2000 + n // 2,
            email=f"e{n // 2}",
            address=f"a{(n + 1) // 2}",
        )
        for n in range(60)
    ]
    shared_phone_rows = [
        person(100 + n, "Cy Ode", phone="20 holders") for n in range(20)
    ]
    shared_phone_rows += [
        person(200 + n, "Di Ode" if n else "Unknown", phone="21 holders")
        for n in range(21)
    ]
    edge_case_rows = [
        person(301, "ÉVA 😀😀", address="Rue É"),
        person(302, "éva ab", address="rue é"),
        person(303, "éva cdef", address="rue é"),
        person(304, "éva ab", email="rue é", phone=""),
        person(305, "éva ab", phone=""),
        *(person(key, "Unknown Fox", phone="5") for key in (306, 307)),
    ]
    silver_df = make_df(
        spark, [*chained_rows, *shared_phone_rows, *edge_case_rows], "prior_silver"
    )
    assert collect_sorted(refresh_masters(store, silver_df)) == reference_master_lookup(
        records(silver_df), {}
    )
    masters = stored(store)[MASTER_TABLE]
    assert [m[:3] for m in masters if m[1] > 1] == [
        (0, 60, 58),
        (100, 20, 100),
        (301, 2, 301),
    ]
    assert masters[0][2:] == collect_sorted(silver_df.filter("customer_id = 58"))[0]
    assert "Partial" in physical_plan(find_duplicate_links(silver_df))


def test_master_ids_stay_stable_and_unique_across_merges_and_splits(spark, store):
    def assign_master_ids(*clusters):
        return {
            row[0]: row[1]
            for row in collect_sorted(refresh_masters(store, people(spark, *clusters)))
        }

    assert assign_master_ids([5], [7, 8], [9]) == {5: 5, 7: 7, 8: 7, 9: 9}
    assert assign_master_ids([3, 5], [8, 9]) == {3: 5, 5: 5, 8: 7, 9: 7}
    assert assign_master_ids([3], [5], [7], [8], [9]) == {
        3: 5,
        5: -1,
        7: -2,
        8: 7,
        9: 9,
    }
    assert assign_master_ids([9], [8], [7], [5], [3]) == {
        3: 5,
        5: -1,
        7: -2,
        8: 7,
        9: 9,
    }


def test_crashed_refresh_leaves_both_tables_unchanged(spark, store):
    refresh_masters(store, people(spark, [1], [2]))
    tables_before = stored(store)
    for crash_point in (1, 2):
        with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
            stop_at_publish(patch, crash_point)
            refresh_masters(store, people(spark, [2], [3]))
        assert stored(store) == tables_before


def test_erasure_updates_master_tables_and_reports_remaining_stream_state(
    spark, store, tmp_path
):
    edit = {"record_id": 1, "batch_id": 1, "customer_id": 1, "phone": "1"}
    edit |= dict.fromkeys(("arrived_at", "created_at"), at("2026-01-01"))
    erasure_requests = [(1, "erased", None, None)]
    input_dir = write_tables(
        tmp_path / "data", customer_feed=[edit], retired_key=erasure_requests
    )
    refresh_masters(store, people(spark, [1], [2]))
    stream_contact_changes(spark, input_dir, warehouse=store.storage.root)
    with pytest.raises(IncompleteErasureError) as exc_info:
        erase_customers(spark, input_dir, warehouse=store.storage.root)
    assert [[row[0] for row in rows] for rows in stored(store).values()] == [[2], [2]]
    remaining_paths = exc_info.value.folders
    assert sum("/master/" in path for path in remaining_paths) == 2
    assert store.table("stream.contact_changes_edits").path in remaining_paths
