"""Tests that compare the graph jobs with pure Python reference implementations."""

from collections import Counter, defaultdict

import pytest

from portledger.analytics import networks, queries
from tests.builders import make_star
from tests.comparison import (
    assert_same_rows,
    reference_connected_components,
    collect_rows,
    run_duckdb,
    collect_sorted_values,
)

KNOWN_TRADE_SQL = """
    select importer_key, exporter_key, least(greatest(risk_score, 0), 100)::double as score,
           upper(trim(inspection_result, ' ')) not in ('', 'CLEARED') as has_finding
    from fact_declarations semi join dim_importer using (importer_key) semi join dim_exporter using (exporter_key)
"""


@pytest.fixture(params=["data_dir", "awkward_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_link_duplicate_importers_matches_reference(spark, folder):
    def normalize(text):
        return " ".join(filter(None, (text or "").upper().split(" ")))

    first_importer_by_match_key, edges = {}, []
    for importer in run_duckdb(folder, "from dim_importer").to_pylist():
        key = importer["importer_key"]
        edges.append((key, key))
        for columns in (
            ("importer_id",),
            ("tax_id",),
            ("importer_name", "country_code"),
        ):
            match_key = tuple(normalize(importer[column]) for column in columns)
            if all(match_key):
                edges.append(
                    (
                        key,
                        first_importer_by_match_key.setdefault(
                            (columns, match_key), key
                        ),
                    )
                )
    firm_by_importer = reference_connected_components(edges)
    declarations = run_duckdb(
        folder, "select importer_key, is_flagged from fact_declarations"
    ).to_pylist()
    metrics = {
        "firm_size": Counter(firm_by_importer.values()),
        "firm_declarations": Counter(
            firm_by_importer.get(row["importer_key"]) for row in declarations
        ),
        "firm_flagged": Counter(
            firm_by_importer.get(row["importer_key"])
            for row in declarations
            if row["is_flagged"]
        ),
    }
    expected = [
        {"importer_key": key, "firm_key": firm}
        | {name: counts[firm] for name, counts in metrics.items()}
        for key, firm in firm_by_importer.items()
    ]
    assert_same_rows(
        collect_rows(queries.link_duplicate_importers(spark, folder)), expected
    )


def test_importers_link_transitively_but_not_across_identifier_types_or_on_blanks(
    spark,
):
    importers = [
        {"importer_id": "x 1", "tax_id": ""},
        {"importer_id": " X  1", "tax_id": "T"},
        {"tax_id": "t", "importer_name": "Café", "country_code": "XA"},
        {"importer_name": "CAFÉ", "country_code": "xa"},
        {
            "importer_id": "T",
            "tax_id": " ",
            "importer_name": "Cafe",
            "country_code": "XA",
        },
    ]
    firms_df = networks.link_duplicate_importers(
        make_star(spark, dim_importer=importers)
    )
    assert collect_sorted_values(firms_df, "firm_key") == [1, 1, 1, 1, 5]


def test_offending_trader_networks_match_reference(spark, folder):
    findings = [
        row
        for row in run_duckdb(folder, KNOWN_TRADE_SQL).to_pylist()
        if row["has_finding"]
    ]
    edges = [((0, row["importer_key"]), (1, row["exporter_key"])) for row in findings]
    network_by_trader = reference_connected_components(edges)
    member_counts = Counter(
        (network, role) for (role, _), network in network_by_trader.items()
    )
    finding_counts = Counter(network_by_trader[importer] for importer, _ in edges)
    expected = [
        {
            "trader_role": ("IMPORTER", "EXPORTER")[role],
            "trader_key": key,
            "network_key": network[1],
            "network_importers": member_counts[network, 0],
            "network_exporters": member_counts[network, 1],
            "network_findings": finding_counts[network],
        }
        for (role, key), network in network_by_trader.items()
    ]
    assert_same_rows(
        collect_rows(queries.offending_trader_networks(spark, folder)), expected
    )


def compute_expected_risk_propagation(snapshot_dir) -> list[dict]:
    partners = defaultdict(list)
    scores = defaultdict(list)
    for row in run_duckdb(snapshot_dir, KNOWN_TRADE_SQL).to_pylist():
        edge = ("IMPORTER", row["importer_key"]), ("EXPORTER", row["exporter_key"])
        for trader, partner in (edge, edge[::-1]):
            partners[trader].append(partner)
            scores[trader].append(row["score"])
    risk = base_risk = {
        trader: sum(values) / len(values) for trader, values in scores.items()
    }
    for _ in range(10):
        risk = {
            t: base_risk[t] / 2 + sum(risk[p] for p in neighbors) / len(neighbors) / 2
            for t, neighbors in partners.items()
        }
    columns = ["trader_role", "trader_key", "partners", "own_score", "network_score"]
    return [
        dict(zip(columns, (*t, len(set(partners[t])), base_risk[t], risk[t])))
        for t in base_risk
    ]


def test_risk_propagation_matches_reference(spark, data_dir):
    assert_same_rows(
        collect_rows(queries.propagate_trader_risk(spark, data_dir)),
        compute_expected_risk_propagation(data_dir),
    )


def test_risk_propagation_matches_reference_with_salted_hot_keys(
    spark, awkward_dir, as_if_large
):
    assert_same_rows(
        collect_rows(queries.propagate_trader_risk(spark, awkward_dir)),
        compute_expected_risk_propagation(awkward_dir),
    )
