"""Small feeds to write and rows to compare."""

import os

import pandas as pd


def write_feeds(folder, results_rows, ratings_rows, fixes_rows):
    """Write the three input tables of a data folder from small Python rows."""
    os.makedirs(folder, exist_ok=True)
    results_cols = [
        "date", "home_team", "away_team", "home_score", "away_score",
        "tournament", "city", "country", "neutral",
    ]
    ratings_cols = ["date", "team", "rating", "change"]
    ts = pd.Timestamp("2024-01-02 10:00:00")

    def with_arrival(rows, cols, prefix):
        df = pd.DataFrame(rows, columns=cols, dtype=object)
        if "received_at" not in df:
            df["received_at"] = [ts + pd.Timedelta(minutes=i) for i in range(len(df))]
        df["received_at"] = pd.to_datetime(df["received_at"]).astype("datetime64[us]")
        df["source_file"] = f"{prefix}/20240102/{prefix}_000.csv"
        return df

    with_arrival(results_rows, results_cols, "results").to_parquet(f"{folder}/match_feed.parquet", index=False)
    with_arrival(ratings_rows, ratings_cols, "ratings").to_parquet(f"{folder}/rating_feed.parquet", index=False)
    pd.DataFrame(fixes_rows, columns=["alias_name", "canonical_name"]).to_parquet(
        f"{folder}/name_fixes.parquet", index=False
    )
    return folder


def rows_of(df):
    """All rows as tuples in a fixed order (nulls sort first)."""
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is not None, str(v)) for v in r))
