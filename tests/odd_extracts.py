"""Generate small random extracts with frequent edge cases. All names, addresses and messages are synthetic.

Values are sampled from short lists to produce duplicate ids, tied dates and adjacent periods. The data is skewed: one
customer accounts for a third of all subscriptions, feedback and change records.
"""

import csv
import io
from datetime import date, timedelta
from pathlib import Path
from random import Random

from revlake.domain import SOURCES, Source
from tests.support import write_extracts

BOUNDARY_DATES = (
    "1970-01-01 2020-10-03 2020-10-04 2020-12-31 2021-01-01 2021-01-31 2022-12-31 2023-01-01 2023-06-30 2023-07-20 "
    "2023-10-22 2023-10-23 2023-11-30 2023-12-24 2023-12-31 2024-01-01 2024-01-08 2024-01-19 2024-01-20 2024-01-21 "
    "2024-01-23 2024-02-03 2024-02-04 2099-12-31"
).split()
BAD_DATES = [
    None,
    "2023-02-29",
    "31/05/2023",
    "2023-05",
    " 2023-05-31",
    "2023-05-31 10:00:00",
    "N/A",
    "",
]
AMOUNTS = [
    "79",
    "79.00",
    "0",
    "0.1",
    "0.2",
    "0.3",
    "289",
    " 1190 ",
    "+86.9",
    "0.79e2",
    "10.125",
    "0.005",
    "5.",
    ".5",
]
BAD_AMOUNTS = [None, "-1", "-0.01", "NaN", "79d", "7,5", "Infinity", "1e999", ""]
SCORES = [
    None,
    None,
    None,
    "0",
    "6",
    "6.5",
    "7",
    "8.5",
    "9",
    " 10",
    "10.5",
    "-1",
    "99",
    "NaN",
    "dez",
]
FLAGS = [None, "True", "False", " YES", "1", "0", "t", "1.0"]
MESSAGES = [
    None,
    "",
    " \xa0",
    "Muito  caro",
    "muito\xa0CARO ",
    "não abre\r\nde novo",
    'diz "erro", em C:\\',
    "NA",
    "🙂",
]
DELIVERY_DAYS = [
    date(2024, 1, 21),
    date(2024, 1, 22),
    date(2024, 1, 23),
    date(2024, 2, 3),
]


class EdgeCaseRowGenerator(Random):
    def category(self, values: tuple[str, ...]) -> str | None:
        value = self.choice(values)
        return self.choice(
            [value] * 12 + [value.upper(), f"\t{value}\xa0", None, " ", "Básico"]
        )

    def day(self) -> str | None:
        random_date = str(date(2022, 6, 1) + timedelta(self.randrange(620)))
        return self.choice(
            [self.choice(BOUNDARY_DATES)] * 5
            + [random_date] * 4
            + [self.choice(BAD_DATES)]
        )

    def customer_id(self, hot_share: float = 1 / 3, known: int = 70) -> str | None:
        number = 0 if self.random() < hot_share else self.randrange(known)
        return self.choice(
            [f"CUST-{number}"] * 25 + [None, f"CUST_{number}", f"cust-{number} ", ""]
        )

    def customers(self, **id_options) -> dict:
        return {
            "customer_id": self.customer_id(**id_options),
            "name": self.choice(
                [f"Firma {self.randrange(60)}"] * 6
                + [f" FIRMA {self.randrange(60)}", None, " ", "x"]
            ),
            "email": self.choice(
                [f"box{self.randrange(90)}@firma.example"] * 7 + [None, "", "X"]
            ),
            "created_at": self.day(),
            "country": self.choice(
                ["BR", "BR", " br ", "MX", "México", "unknown", " ", None]
            ),
        }

    def subscriptions(self, known: int = 260) -> dict:
        prefix = self.choice(["sub_", "sub_", "SUB-", "SUB", " Sub-", "mig_sub_"])
        return {
            "subscription_id": self.choice(
                [f"{prefix}{self.randrange(known)}"] * 20 + [None, " "]
            ),
            "customer_id": self.customer_id(),
            "mrr": self.choice(AMOUNTS * 4 + BAD_AMOUNTS),
            "start_date": self.day(),
            "end_date": self.choice([self.day(), self.day(), None]),
        }

    def feedbacks(self) -> dict:
        return {
            "feedback_id": self.choice(
                [f"FB-{self.randrange(600)}"] * 20 + [None, "FB-0", "fb-0"]
            ),
            "customer_id": self.customer_id(),
            "message": self.choice(MESSAGES + [f"erro {self.randrange(30)}"] * 6),
            "created_at": self.day(),
            "nps_score": self.choice(SCORES),
            "resolved": self.choice(FLAGS),
        }

    def rows(self, source: Source, num_rows: int, **options) -> list[dict]:
        categories = source.domains.items()
        return [
            {column: self.category(values) for column, values in categories}
            | getattr(self, source.name)(**options)
            for _ in range(num_rows)
        ]

    def export(self, rows: list[dict]) -> list[dict]:
        """Assign non-contiguous `row_order` values that are independent of the physical row order."""
        return [
            row | {"row_order": order}
            for row, order in zip(rows, self.sample(range(10**6), len(rows)))
        ]

    def changes(self, rows: list[dict]) -> list[dict]:
        """Convert rows to out-of-order change records, duplicating 10% to simulate redelivery."""
        change_numbers = self.sample(range(10**7), len(rows))
        changes = [
            row | {"change_no": n, "delivered_on": self.choice(DELIVERY_DAYS)}
            for row, n in zip(rows, change_numbers)
        ]
        return changes + self.sample(changes, len(changes) // 10)

    def csv_file(self, source: Source) -> str | None:
        header = [
            *source.columns,
            *self.sample(
                ["nota fiscal", "NA", "Plan", "a,b"], self.choice([0, 0, 1, 2])
            ),
        ]
        self.shuffle(header)
        header = header[self.choice([0] * 9 + [2]) :]
        records = []
        for row in self.rows(source, self.randrange(9)):
            fields = [
                row.get(name, self.choice(["", "NULL", " extra "])) for name in header
            ]
            records.append(
                self.choice(
                    [fields] * 40 + [fields[:3], fields[:3], [], [], [*fields, ""]]
                )
            )
        buffer = io.StringIO()
        quoting = self.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(
            buffer, quoting=quoting, lineterminator=self.choice(["\n", "\r\n"])
        ).writerows([header, *records])
        content = self.choice(["", "", "\N{BYTE ORDER MARK}", "\n"]) + buffer.getvalue()
        return self.choice(
            [content] * 12 + [content.rstrip("\r\n")] * 4 + [None, "", ";".join(header)]
        )

    def landing_file(self, file_id: int) -> dict:
        source = self.choice(SOURCES)
        return {
            "file_id": file_id,
            "delivered_on": self.choice(DELIVERY_DAYS),
            "source_name": self.choice([source.name] * 15 + [source.name.title()]),
            "file_name": f"{source.name}_{file_id}.csv",
            "content": self.csv_file(source),
        }


def make_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    generator = EdgeCaseRowGenerator(seed)
    customers, subscriptions, feedbacks = SOURCES
    return {
        "raw_customers": generator.export(
            generator.rows(customers, 130, hot_share=0, known=60)
        ),
        "raw_subscriptions": generator.export(generator.rows(subscriptions, 600)),
        "raw_feedbacks": generator.export(generator.rows(feedbacks, 1200)),
        "customer_updates": generator.changes(generator.rows(customers, 150)),
        "subscription_updates": generator.changes(
            generator.rows(subscriptions, 300, known=300)
        ),
        "landing_files": [generator.landing_file(file_id) for file_id in range(1, 121)],
    }


def write_edge_case_extracts(data_dir: Path, seed: int = 1) -> str:
    return write_extracts(data_dir, **make_edge_case_tables(seed))
