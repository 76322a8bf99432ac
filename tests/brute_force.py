"""Brute-force Python reference implementations of queries with no SQL version. Each takes the data directory."""

import csv
import io
import re
from collections import Counter, defaultdict
from datetime import datetime
from itertools import combinations

from tests.support import arrow_table, read_parquet_records, run_sql
from venuedex.plans import links_sql, master_sql, terms_sql
from venuedex.plans.common_sql import to_international_phone, site

_FEEDS = [
    "map restaurants",
    "map cafes",
    "map bakeries",
    "web bars",
    "web nightclubs",
    "market supermarkets",
]
_RANKED_RECORD = """
    source_rank int, file_id bigint, record_no int, name string, category string, neighborhood string,
    full_address string, phone string, rating double, review_count bigint, website_url string,
    google_maps_url string, links_on_site string, source string, scraped_at timestamp"""


def edit_distance(a: str, b: str, max_distance: int) -> int | None:
    """Return the Levenshtein distance, or None if it exceeds ``max_distance``."""
    if abs(len(a) - len(b)) > max_distance:
        return None
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b, start=1):
            row.append(
                min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (char_a != char_b))
            )
        if min(row) > max_distance:
            return None
    return row[-1] if row[-1] <= max_distance else None


def components(edges) -> set[frozenset]:
    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, frozenset([a])) | component_by_node.get(
            b, frozenset([b])
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def page_rank(edges, iterations: int, damping: float) -> dict:
    nodes = {node for edge in edges for node in edge}
    out_degree = Counter(a for a, _ in edges)
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        contributions = dict.fromkeys(
            nodes,
            sum(scores[node] for node in nodes if not out_degree[node]) / len(nodes),
        )
        for a, b in edges:
            contributions[b] += scores[a] / out_degree[a]
        scores = {
            node: (1 - damping) / len(nodes) + damping * contributions[node]
            for node in nodes
        }
    return scores


def propagate_labels(labels: dict, adjacency: dict) -> dict:
    """Propagate labels by majority vote and return ``(label, iteration)`` for each newly labelled node."""
    labels, propagated, iteration = dict(labels), {}, 0
    while True:
        iteration += 1
        votes = {
            node: Counter(labels[n] for n in neighbors if n in labels)
            for node, neighbors in adjacency.items()
        }
        new_labels = {
            node: max(sorted(counts), key=counts.get)
            for node, counts in votes.items()
            if counts and node not in labels
        }
        if not new_labels:
            return propagated
        labels |= new_labels
        propagated |= {node: (label, iteration) for node, label in new_labels.items()}


def site_authority_rank(data_dir):
    edges = [(row["a"], row["b"]) for row in run_sql(data_dir, links_sql.SITE_EDGES)]
    in_degree = Counter(b for _, b in edges)
    out_degree = Counter(a for a, _ in edges)
    for node, score in page_rank(edges, 20, 0.85).items():
        yield {
            "site": node,
            "score": score,
            "in_degree": in_degree[node],
            "out_degree": out_degree[node],
        }


def similar_venue_names(data_dir):
    names_by_neighborhood = defaultdict(list)
    for row in run_sql(data_dir, master_sql.MASTER_ROWS):
        names_by_neighborhood[row["neighborhood"]].append(row["name"].lower())
    for neighborhood, names in names_by_neighborhood.items():
        for a, b in combinations(sorted(names), 2):
            if distance := edit_distance(a, b, max(len(a), len(b)) // 10):
                yield {
                    "neighborhood": neighborhood,
                    "name_a": a,
                    "name_b": b,
                    "distance": distance,
                }


def neighborhood_propagation(data_dir):
    match_key_columns = (
        f"{to_international_phone('phone')} AS number, {site('website_url')} AS site"
    )
    query = f"SELECT *, {match_key_columns} FROM ({master_sql.MASTER_ROWS})"
    rows = {
        (row["source_rank"], row["row_id"]): row for row in run_sql(data_dir, query)
    }
    venues_by_match_key = defaultdict(set)
    adjacency = defaultdict(set)
    for key, row in rows.items():
        if re.fullmatch(r"\+259[0-9]{9}", row["number"] or ""):
            venues_by_match_key["phone", row["number"]].add(key)
        if row["site"]:
            venues_by_match_key["site", row["site"]].add(key)
    for group in venues_by_match_key.values():
        for key in group if len(group) <= 25 else ():
            adjacency[key] |= group
    areas = {
        area["name"].lower()
        for area in read_parquet_records(f"{data_dir}/areas.parquet")
    }
    seed_labels = {
        key: row["neighborhood"]
        for key, row in rows.items()
        if row["neighborhood"].lower() in areas
    }
    propagated = propagate_labels(seed_labels, adjacency)
    for key in rows.keys() - seed_labels.keys():
        area, iteration = propagated.get(key, (None, None))
        yield {
            "source_rank": key[0],
            "row_id": key[1],
            "suggested_area": area,
            "round_no": iteration,
        }


def term_spelling_suggestions(data_dir):
    terms = [
        row for row in run_sql(data_dir, terms_sql.TERM_NORMALIZE) if row["is_valid"]
    ]
    label_counts = Counter(row["label"] for row in terms if row["method"] == "model")
    for term, request_count in Counter(
        row["label"] for row in terms if row["method"] == "local"
    ).items():
        candidates = [
            (edit_distance(term, label, 2), -count, label)
            for label, count in label_counts.items()
        ]
        matches = [candidate for candidate in candidates if candidate[0] is not None]
        distance, _, suggestion = min(matches, default=(None, None, None))
        yield {
            "term": term,
            "requests": request_count,
            "suggestion": suggestion,
            "distance": distance,
        }


def term_synonym_groups(data_dir):
    terms_sql_join = f"({terms_sql.TERM_NORMALIZE}) JOIN term_requests USING (run_id)"
    corrections_sql = f"FROM {terms_sql_join} WHERE method = 'model' AND is_valid"
    edges = [
        (row["raw_term"].strip().lower(), row["label"].strip().lower())
        for row in run_sql(data_dir, corrections_sql)
    ]
    label_counts = Counter(label for _, label in edges)
    for group in components(edges):
        label = min(group, key=lambda term: (-label_counts[term], term))
        yield from (
            {"term": term, "group_label": label, "group_size": len(group)}
            for term in group
        )


def listing_files_read(data_dir):
    for file in read_parquet_records(f"{data_dir}/listing_files.parquet"):
        content = file.pop("content")
        header, *rows = (
            _parse_complete_records(content) if len(content.encode()) > 10 else [None]
        )
        for record_no, values in enumerate(rows, start=1):
            if len(values) == len(header):
                fields = {
                    name: value
                    for name, value in zip(header, values)
                    if value not in ("", "nan", "None")
                }
                yield {
                    "file_id": file["file_id"],
                    "record_no": record_no,
                } | file | _cast_fields(fields)


def listing_files_import(data_dir):
    rows_by_dataset = defaultdict(list)
    for row in listing_files_read(data_dir):
        rows_by_dataset[row["source"], row["dataset"]].append(row)
    for (source, dataset), rows in rows_by_dataset.items():
        yield {
            "source": source,
            "dataset": dataset,
            "total_rows": len(rows),
            "with_rating": sum(row["rating"] is not None for row in rows),
            "with_phone": sum(row["phone"] is not None for row in rows),
            "with_website": sum(
                (row["website_url"] or "").startswith("http") for row in rows
            ),
            "with_map_link": sum(row["google_maps_url"] is not None for row in rows),
        }


def master_from_files(data_dir):
    ranked_rows = [
        row
        | {
            "source_rank": _FEEDS.index(feed),
            "source": (
                "Google Maps / SerpApi"
                if row["source"] == "map"
                else "Brave Search API"
            ),
            "review_count": row["review_count"] if row["source"] == "map" else None,
            "google_maps_url": (
                None if row["source"] == "web" else row["google_maps_url"]
            ),
        }
        for row in listing_files_read(data_dir)
        if (feed := f"{row['source']} {row['dataset']}") in _FEEDS
    ]
    query = f"SELECT * EXCLUDE (source_rank) FROM ({master_sql.build_master_sql('FROM ranked', 'file_id, record_no')})"
    return run_sql(data_dir, query, ranked=arrow_table(_RANKED_RECORD, ranked_rows))


def _parse_complete_records(content: str) -> list[list[str]]:
    """Parse the non-empty CSV records.

    A final record with an unclosed quote consumes the appended sentinel line and is dropped along with it.
    """
    buffer = io.StringIO(content.removeprefix("\ufeff") + "\nend", newline="")
    return [values for values in csv.reader(buffer) if values][:-1] or [[]]


def _cast_fields(fields: dict) -> dict:
    rating = fields.get("rating", "").strip()
    review_count = fields.get("review_count", "").strip()
    try:
        scraped_at = datetime.fromisoformat(fields.get("scraped_at", "").strip())
    except ValueError:
        scraped_at = None
    return {
        **{name: fields.get(name) for name in ("name", "category", "neighborhood")},
        "full_address": fields.get("full_address", fields.get("address")),
        "phone": fields.get("phone"),
        "rating": float(rating) if re.fullmatch(r"-?\d+(\.\d+)?", rating) else None,
        "review_count": (
            int(float(review_count))
            if re.fullmatch(r"-?\d+(\.0+)?", review_count)
            else None
        ),
        "website_url": fields.get("website", fields.get("url")),
        **{name: fields.get(name) for name in ("google_maps_url", "links_on_site")},
        "scraped_at": scraped_at if scraped_at and scraped_at.tzinfo else None,
    }
