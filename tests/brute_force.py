"""Brute-force reference implementations used to validate the approximate jobs."""

from __future__ import annotations

import unicodedata
from collections import Counter, defaultdict

import numpy as np
import regex

from tests.support import parse_utc, read_raw_rows


def load_valid_vectors(
    data_dir: str, zero_too: bool = False
) -> tuple[list[str], np.ndarray]:
    """Return the IDs and vectors of videos with 384 finite features, skipping zero vectors unless `zero_too` is set."""
    vectors_by_id = {}
    for video in read_raw_rows(data_dir, "videos"):
        vector = np.array(video["content_features"] or [], dtype=float)
        if (
            len(vector) == 384
            and np.isfinite(vector).all()
            and (zero_too or vector.any())
        ):
            vectors_by_id[video["videoid"]] = vector
    return list(vectors_by_id), np.array(list(vectors_by_id.values())).reshape(-1, 384)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving zero rows unchanged."""
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-300)


def current_ratings(data_dir: str) -> dict[tuple[str, str], dict]:
    """Return the latest valid rating row for each (user, video) pair."""
    valid_rows = [
        row
        for row in read_raw_rows(data_dir, "user_ratings")
        if row["rating"] in (1, 2, 3, 4, 5)
    ]
    valid_rows.sort(
        key=lambda row: (row["rating_date"] or parse_utc("0001-01-01"), row["rating"])
    )
    return {(row["userid"], row["videoid"]): row for row in valid_rows}


def to_dense_matrix(
    entries: dict[tuple, float], rows: list, columns: list
) -> np.ndarray:
    """Build a dense matrix from sparse entries, ignoring those outside the given rows and columns."""
    row_index, column_index = (
        {name: i for i, name in enumerate(names)} for names in (rows, columns)
    )
    matrix = np.zeros((len(rows), len(columns)))
    for (row, column), value in entries.items():
        if row in row_index and column in column_index:
            matrix[row_index[row], column_index[column]] = value
    return matrix


def build_rating_matrix(
    data_dir: str, videos: list[str] | None = None
) -> tuple[list[str], list[str], np.ndarray]:
    """Return the user IDs, video IDs and matrix of current ratings, with 0 for missing ratings."""
    ratings = {pair: row["rating"] for pair, row in current_ratings(data_dir).items()}
    users = sorted({user for user, _ in ratings})
    videos = sorted({video for _, video in ratings}) if videos is None else videos
    return users, videos, to_dense_matrix(ratings, users, videos)


def get_distinct_tags(video: dict) -> set[str]:
    """Return a video's distinct non-empty tags."""
    return {tag for tag in video["tags"] or [] if tag}


def count_terms(*texts: str | None) -> Counter:
    """Count the occurrences of each search term in the texts."""
    decomposed = unicodedata.normalize("NFD", " ".join(filter(None, texts)).lower())
    return Counter(regex.findall(r"[\p{L}\p{N}]+", regex.sub(r"\p{M}", "", decomposed)))


def count_video_terms(data_dir: str) -> dict[str, Counter]:
    """Return the term counts of each video's name, description and tags."""
    videos = read_raw_rows(data_dir, "videos")
    return {
        video["videoid"]: count_terms(
            video["name"], video["description"], *get_distinct_tags(video)
        )
        for video in videos
    }


def compute_tf_idf(
    term_counts: dict[str, Counter], corpus: dict[str, Counter]
) -> np.ndarray:
    """Return one L2-normalized TF-IDF row per text, using the corpus vocabulary."""
    doc_freq = Counter(term for counts in corpus.values() for term in counts)
    term_freq = {
        (name, term): count
        for name, counts in term_counts.items()
        for term, count in counts.items()
    }
    idf = np.log((len(corpus) + 1) / (np.array(list(doc_freq.values())) + 1))
    return normalize_rows(
        to_dense_matrix(term_freq, list(term_counts), list(doc_freq)) * idf
    )


class RankingComparison:
    """Compare (query, rank, item, score) hits with a full matrix of exact scores, where NaN marks excluded pairs.

    The constructor asserts that every score matches the exact one and that every ranking is sorted and has no duplicates.
    """

    def __init__(
        self,
        hits: list[tuple],
        queries: list,
        items: list,
        exact_scores: np.ndarray,
        limit: int,
    ) -> None:
        item_index = {item: i for i, item in enumerate(items)}
        hits_by_query = defaultdict(list)
        for query, *hit in sorted(hits):
            hits_by_query[query].append(hit)
        assert set(hits_by_query) <= set(queries)
        self.found, self.best = [], []
        for query, row in zip(queries, exact_scores):
            ranking = hits_by_query[query]
            assert [rank for rank, _, _ in ranking] == list(range(1, len(ranking) + 1))
            assert len({item for _, item, _ in ranking}) == len(ranking) <= limit
            assert ranking == sorted(
                ranking, key=lambda hit: (-round(hit[2], 6), hit[1])
            )
            expected_scores = row[[item_index[item] for _, item, _ in ranking]]
            assert np.all(
                np.abs(expected_scores - [score for _, _, score in ranking]) < 1e-5
            )
            self.found.append(expected_scores)
            self.best.append(-np.sort(-row[~np.isnan(row)])[:limit])

    @property
    def lists_are_full(self) -> bool:
        """Whether every query returned as many hits as its exact top-k."""
        return all(
            len(retrieved) == len(top_k)
            for retrieved, top_k in zip(self.found, self.best)
        )

    @property
    def served(self) -> float:
        """Query coverage: among queries with eligible items, the fraction that returned at least one hit."""
        return np.mean(
            [
                len(retrieved) > 0
                for retrieved, top_k in zip(self.found, self.best)
                if len(top_k)
            ]
            or [1]
        )

    @property
    def recall(self) -> float:
        """The fraction of hits that score at least as high as the last item of the exact top-k."""
        in_top_k = [
            score >= top_k[-1] - 1e-5
            for retrieved, top_k in zip(self.found, self.best)
            for score in retrieved
        ]
        return np.mean(in_top_k or [1])

    @property
    def score_share(self) -> float:
        """The total score of the hits divided by the total score of the exact top-k rankings."""
        ideal_total = sum(map(np.sum, self.best))
        return sum(map(np.sum, self.found)) / ideal_total if ideal_total else 1.0
