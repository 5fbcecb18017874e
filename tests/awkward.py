"""Generate a small synthetic dataset of edge cases.

Values are drawn from small pools, so nulls, ties, duplicates, updated keys, boundary values,
cycles and inconsistent timestamps all occur often. The data is skewed towards one thread.
"""

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

from tests.rows import as_line, january_timestamp, write_dataset
from turnmart.schema import CAPABILITY_FLAGS, LATENCIES, TOKEN_COUNTS

SAMPLE_VERSIONS = [
    *["i1.0.0"] * 5,
    *["i1.0.1"] * 3,
    "i10.0",
    "I1.0.0",
    "i1.0.1 ",
    "free",
    "",
]
SAMPLE_NODES = [
    "router",
    "generate_answer_with_rag",
    "generate_simple_response",
    "Router",
    "",
]
# The last two values sort in opposite orders by code point and by UTF-16 code unit.
SAMPLE_NAMES = ["a", "B", "", "～", "\U0001f600"]
SAMPLE_QUESTIONS = [
    "Why?",
    " why?\n",
    "WHY?",
    "a\t\r\n b",
    "A  B",
    "a b",
    "É",
    "é",
    " \t",
    "",
]
SAMPLE_TIMES = [
    "00:00",
    "10:00",
    "10:30",
    "11:00:00.000001",
    "11:15",
    "12:00",
    "23:59:59.999999",
]
SAMPLE_LATENCIES_MS = [-3.5, 0.0, 4999.9, 5000.0, 30000.0, 30000.1]
MALFORMED_LINES = [
    "",
    "  ",
    "\t",
    "null",
    "[{}]",
    "{} {}",
    '{"query": 1}',
    '{"run_id": "cut',
    "{}",
]


class _EdgeCaseGenerator(random.Random):
    def maybe(self, value, null_rate: float = 0.08):
        return None if self.random() < null_rate else value

    def pick(self, values, null_rate: float = 0.08):
        return self.maybe(self.choice(values), null_rate)

    def several(self, factory, max_size: int):
        return self.maybe(
            [self.maybe(factory()) for _ in range(self.randint(0, max_size))]
        )

    def instant(self, days):
        if self.random() < 0.02:
            return datetime(1969, 12, 31, 23, 59, 59, 500_000, UTC)
        return self.maybe(
            january_timestamp(self.choice(days), self.choice(SAMPLE_TIMES)), 0.04
        )

    def document(self, base_doc_id: int) -> dict:
        scores = [-0.5, 0.0, 0.1, 0.3, 0.7, 0.95, 1.0, 1.5]
        section = self.randrange(12)
        metadata = {
            "id": self.maybe(
                f"{self.choice(SAMPLE_NAMES[2:])}{base_doc_id + self.randrange(2)}"
            ),
            "source": self.pick(["wiki", "Wiki"]),
            "section_title": self.maybe(str(section)),
            "parent_section": self.pick(
                [str(section // 2), str(section ^ 1), "top"], 0.7
            ),
            "original_score": self.pick(scores),
            "rerank_score": self.pick(scores),
            "score_by_source": self.pick(scores),
            "language": self.pick(["en", "EN"]),
            "namespace": self.pick(["public", ""]),
            "index_source": self.pick(["dense", "sparse"]),
        }
        content = self.pick(["same"] * 8 + SAMPLE_NAMES)
        return {
            "content": content,
            "score": self.pick(scores),
            "metadata": self.maybe(metadata),
        }

    def evaluation(self, days) -> dict:
        evaluator = self.pick(SAMPLE_NAMES)
        return {
            "node_name": self.pick(SAMPLE_NODES),
            "evaluator_name": evaluator,
            "timestamp": self.instant(days),
            "overall_success": self.maybe(
                self.random() > (0.7 if evaluator == "B" else 0.15)
            ),
            "prompt_tokens": self.pick([-1, 0, 5]),
            "completion_tokens": self.pick([-1, 0, 5]),
            "classification": self.pick(SAMPLE_NAMES[:3]),
            **{
                flag: self.pick([True, True, True, False], 0.5)
                for flag in CAPABILITY_FLAGS
            },
        }

    def turn(self, days) -> dict:
        start = self.instant(days)
        base_doc_id = int(self.randrange(30) * 1.2)
        duration = timedelta(minutes=self.choice([-1, 0, 30, 90, 5000]))
        return {
            "run_id": self.pick(["run"] * 4 + ["", "other"], 0.05),
            "thread_id": self.pick(["busy"] * 6 + SAMPLE_NAMES, 0.05),
            "turn_index": self.pick([*range(-2, 24), *range(4092, 4099), 10**12], 0.05),
            "graph_version": self.pick(SAMPLE_VERSIONS),
            "timestamp_start": start,
            "timestamp_end": self.maybe(start and start + duration),
            "query": self.pick(SAMPLE_QUESTIONS),
            "response": self.pick(SAMPLE_NAMES),
            **{name: self.pick(SAMPLE_LATENCIES_MS) for name in LATENCIES},
            **{
                name: self.pick([-1, 0, 5, 10, 3_000_000])
                for name in TOKEN_COUNTS.values()
            },
            "retrieved_docs": self.several(lambda: self.document(base_doc_id), 5),
            "evaluations": self.several(lambda: self.evaluation(days), 4),
            "loaded_at": january_timestamp(
                self.choice(days), self.choice(["00:00", "18:00"])
            ),
            "client_region": self.pick(SAMPLE_NAMES),
        }

    def turns(self, count: int, days) -> list[dict]:
        turns = [self.turn(days) for _ in range(count)]
        return turns + self.choices(turns, k=count // 10)


def write_edge_case_dataset(output_dir: Path, seed: int, n_turns: int = 400) -> str:
    """Write all five input tables, with about ``n_turns`` staged turns."""
    generator = _EdgeCaseGenerator(seed)
    lines = [
        *map(as_line, generator.turns(n_turns // 3, [3, 8, 9, 15, 16])),
        *MALFORMED_LINES,
    ]
    prices = {
        "i1.0.0": (0.4, 1.6, 0.4, 1.6),
        "i1.0.1": (0.15, 0.6, 0.04, 0.15),
        "free": (0,) * 4,
    }
    return write_dataset(
        output_dir,
        daily_load=generator.turns(
            n_turns, [1, 2, 3, 5, 6, 7, 8, 9, 10, 10, 10, 10, 17, 21]
        ),
        next_load=generator.turns(n_turns // 4, [2, 20, 21, 22, 22, 23]),
        log_files=[
            {
                "file_id": file_id,
                "file_name": generator.choice(
                    [*SAMPLE_NAMES, "../up", "_hidden", "a*"]
                ),
                "folder": generator.choice(["raw", "raw", "raw", "archive", "Raw"]),
                "landed_at": january_timestamp(generator.choice([16, 17])),
            }
            for file_id in range(14)
        ],
        log_lines=[
            {
                "file_id": generator.randrange(2, 15),
                "line_no": line_no,
                "line_text": text,
            }
            for line_no, text in enumerate(lines, start=1)
        ],
        token_prices=[
            {
                "graph_version": version,
                **{f"{k}_price": p for k, p in zip(TOKEN_COUNTS, amounts)},
            }
            for version, amounts in prices.items()
        ],
    )
