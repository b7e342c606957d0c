"""Small synthetic input tables in which most rows are edge cases.

Each table is skewed, with a third of its rows on one hot key. The data includes duplicate rows,
tied and pre-1970 timestamps, and empty, padded, very long or deliberately malformed strings.
"""

import json
import random
from datetime import UTC, datetime

import pyarrow.parquet as pq

from clickmere.schemas import INPUT_SCHEMAS
from tests.rows import NOW, answer, timestamp_at, chunk, make_table, verdict

EDGE_CASE_TEXTS = [
    "",
    " ",
    "vüe",
    "Click",
    "a/b=%c",
    "😀",
    "\uffff",
    "x" * 300,
    "{a}",
    "007",
]
EDGE_CASE_TIMESTAMPS = [
    datetime(1969, 12, 31, 23, 59, 59, 500_000, UTC),
    datetime(2200, 1, 1, tzinfo=UTC),
]
EDGE_CASE_VALUES = ["NaN", "-Infinity", "1e300", "-0", "", " 2e1 ", "hello"]
WORDS = ["Click", "fraud", "review", "HIGH", "größe", "queue.", "a", "", "\t"]
DOCUMENTS = [f"guide {n}.md" for n in range(8)]
RISKS = ["low", "medium", "high"]
STATUSES = ["pending", "approved", "escalated", "dismissed"]


def write_tables(output_dir, rows_by_table):
    """Write every input table as Parquet; tables missing from ``rows_by_table`` are empty."""
    for name, ddl in INPUT_SCHEMAS.items():
        pq.write_table(
            make_table(ddl, rows_by_table.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def forest_nodes():
    """Build node rows for three forest versions, each with one split per feature."""
    return [
        (version, tree, *node, 64, -0.5)
        for version in (8, 9, 10)
        for tree, split in enumerate(
            [("value", 7.0 * version), ("timestamp_unix", 2e9)]
        )
        for node in [
            (0, *split, 1, 2, 64),
            (1, "leaf", 0, -1, -1, 63),
            (2, "leaf", 0, -1, -1, 1),
        ]
    ]


class EdgeCaseTableGenerator(random.Random):
    """Generate random table rows, deterministically for a given seed."""

    def tables(self):
        chunks = [chunk(self.key(DOCUMENTS), n, self.text()) for n in range(40)]
        return {
            "topic_messages": [self.message(n) for n in range(400)],
            "bronze_events": self.with_copies(
                [self.event(days=-2) for _ in range(300)]
            ),
            "scored_events": self.with_copies([self.prediction(n) for n in range(300)]),
            "forest_nodes": forest_nodes(),
            "knowledge_files": [self.file(n) for n in range(20)],
            "knowledge_chunks": chunks,
            "embedding_responses": self.with_copies(
                [
                    (n, self.key(chunks)[0], self.vector(), self.time())
                    for n in range(120)
                ]
            ),
            "search_questions": [(n, self.text(), self.vector()) for n in range(8)],
            "insight_responses": self.with_copies(
                [self.response(n) for n in range(300)]
            ),
            "judge_responses": self.with_copies(
                [self.judgement(n) for n in range(400)]
            ),
            "review_queue": [self.review(n) for n in range(150)],
            "review_decisions": self.with_copies(
                [self.decision(n) for n in range(200)]
            ),
        }

    def mostly(self, typical_values, edge_cases):
        return self.choice(typical_values if self.random() < 0.8 else edge_cases)

    def key(self, keys):
        return keys[0] if self.random() < 1 / 3 else self.choice(keys)

    def with_copies(self, rows):
        return rows + [self.key(rows) for _ in rows[::2]]

    def time(self, days=0):
        return self.mostly(
            [timestamp_at(days=self.randint(days, 0), minutes=self.randrange(90))],
            EDGE_CASE_TIMESTAMPS,
        )

    def text(self):
        return " ".join(self.choices(WORDS, k=self.randrange(6)))

    def vector(self):
        edge_cases = [
            None,
            [],
            [0.0] * 64,
            [None] * 64,
            [float("nan")] * 64,
            [1e30] * 64,
            [1.0] * 65,
        ]
        return self.mostly(
            [[self.gauss() for _ in range(64)], [1.0, 2.0] * 32], edge_cases
        )

    def event(self, days=0):
        return {
            "event_id": self.mostly(
                [f"e{self.key(range(150))}"], [None, *EDGE_CASE_TEXTS]
            ),
            "event_type": self.mostly(
                ["click", "purchase", "view"], [None, *EDGE_CASE_TEXTS]
            ),
            "timestamp": self.mostly([self.time(days)], [None, NOW]),
            "value": self.mostly([str(self.randrange(99))], [None, *EDGE_CASE_VALUES]),
        }

    def message(self, n):
        payload = json.dumps(self.event(), default=datetime.isoformat).encode()
        edge_cases = [
            None,
            b"",
            b"\xff",
            b"{}",
            payload[:-1],
            b"[%s]" % payload,
            b'{"timestamp":5,"value":[1]}',
        ]
        sender = self.mostly(["a", "b"], [None, ""])
        offset = n * 70_000 + self.randrange(3)
        return (
            offset,
            self.key(range(3)),
            sender,
            self.mostly([payload], edge_cases),
            self.time(),
        )

    def prediction(self, n):
        event_id, run = ("e0", n) if n < 100 else (f"e{n % 130 + 1}", n // 130)
        event_type = self.mostly(["click", "view"], EDGE_CASE_TEXTS)
        event_time = self.mostly(
            [timestamp_at(days=-50), self.time(-1), self.time(-1)], EDGE_CASE_TIMESTAMPS
        )
        value = self.mostly([self.randrange(99)], [60.0, -0.0, 1e15, 5e-7])
        score = self.randint(-9, 9) / 64
        label = self.choice([0, 1, None, 2])
        anomaly_flag = self.mostly([-1, 1], [0, -2])
        return (
            event_id,
            event_type,
            event_time,
            value,
            score,
            anomaly_flag,
            label,
            timestamp_at(days=run % 3),
            f"r{run}",
        )

    def file(self, n):
        folder = self.mostly(["incidents", "playbooks"], ["drafts"])
        fragments = ["a" * 450, "😀" * 901, "b", "\n\n", "\r\n\r", "\u3000", "\n\n\n"]
        text = "".join(self.choices(fragments, k=self.randrange(12)))
        return (
            f"{n}/{folder}/{self.key([*DOCUMENTS, 'new.md', 'a.txt'])}",
            text,
            self.time(),
        )

    def reply(self, text):
        edge_cases = [
            None,
            "",
            "```",
            text[:-1],
            text + " ok",
            "{}",
            text.replace('"', "'"),
        ]
        return self.mostly([text, f" ```json\n{text}```"], edge_cases)

    def response(self, n):
        text = answer(
            risk_level=self.mostly(RISKS, ["High", None]),
            confidence=self.mostly([0, 0.7, "0.75", 1], [1.5, "fair"]),
            source_document=self.mostly(DOCUMENTS, [*EDGE_CASE_TEXTS, 7]),
        )
        task = self.mostly(["insight", "rag", "rag"], ["RAG"])
        model = self.choice(["m", ""])
        context = self.mostly(
            [f"Source: {self.key(DOCUMENTS)}\ntext"], [None, "", "{a}"]
        )
        event_id = f"e{self.key(range(1, 150))}"
        return (n, event_id, task, model, "v", context, self.reply(text), self.time())

    def judgement(self, n):
        text = verdict(
            relevance_score=self.mostly([1, 3, "4", 5.0], [0, 2.5]),
            hallucination_risk=self.choice(RISKS),
            hallucination_detected=self.mostly([True, False], ["true"]),
        )
        return (n, self.key(range(320)), "judge", "v", self.reply(text), self.time())

    def review(self, n):
        return {
            "review_id": f"q{n}",
            "event_id": f"e{self.key(range(150))}",
            "risk_level": self.mostly(RISKS, [None, "High"]),
            "confidence": self.choice([None, 0.005, 0.125, 0.74, 0.75, 1.0]),
            "related_incident": self.choice([None, " Click ", *EDGE_CASE_TEXTS]),
            "source_document": self.mostly(DOCUMENTS, [None, ""]),
            "review_status": self.mostly(STATUSES, ["Pending", ""]),
            "review_priority": self.mostly(["urgent", "normal"], ["Urgent"]),
            "review_created_ts": self.time(days=-20),
            "reviewed_ts": self.mostly([self.time(days=-5)], [None]),
        }

    def decision(self, n):
        status = self.choice([None, *STATUSES])
        decision_time = self.mostly([self.time(days=-5)], [None])
        return (
            n,
            f"q{self.key(range(170))}",
            status,
            self.choice([None, "note"]),
            "ana",
            decision_time,
        )
