"""Generate small, seeded tables of mostly edge cases. All data is synthetic, and much is deliberately malformed.

Values are drawn from short lists, so that ties, duplicates, nulls and boundary amounts are common.
"""

import json
from itertools import pairwise
from random import Random

from tests import rows

PROVIDERS = ["1000000001"] * 4 + [
    "1000000002",
    "1000000003",
    "1000000004",
    "1000000005",
    "1000000001 ",
    "",
    "é",
    "𝟗",
]
MEMBERS = ["M1", "M1", "M2", "M3", "m1", "", None]
DAYS = [
    "2023-12-29",
    "2024-01-02",
    "2024-01-31",
    "2024-02-29",
    "2024-03-01",
    "2024-03-08",
    "2024-03-10",
] + [f"2024-03-{day}" for day in (11, 18, 19, 20, 21, 22, 25, 27, 28, 28, 29)]
LATER_DAYS = [
    "2024-03-29",
    "2024-03-30",
    "2024-03-31",
    "2024-04-01",
    "2024-04-03",
    "2024-04-05",
    "2024-04-06",
]
TIMES = [
    "00:00",
    "02:30",
    "12:00",
    "13:00",
    "14:00",
    "14:00:59.999999",
    "21:00",
    "22:00",
    "23:59:59.999999",
]
AMOUNTS = [
    "100",
    "100",
    "100",
    "50",
    "1",
    "1.01",
    "0",
    "-100",
    "-0.01",
    "2.67",
    "10000",
    "12345.67",
    "25000",
]
UNROUNDED = AMOUNTS + [
    "0.005",
    "2.665",
    "2.675",
    "-0.125",
    "100.005",
    "99999999.995",
    "123456789012.3456",
    None,
]
DECISIONS = ["APPROVED"] * 5 + [
    "PARTIAL",
    "PARTIAL",
    "DENIED",
    "PENDED",
    "approved",
    " PARTIAL ",
    "",
    None,
]
STATUSES = [
    "SUBMITTED",
    "SUBMITTED",
    "SETTLED",
    "SETTLED",
    "SETTLED",
    "REJECTED",
    "REVERSED",
    "settled",
]
CODES = ["REJ-77", "REJ-82", "REJ-01", "REJ-77 ", "rej-82", "", None]
ROUTINGS = [rows.ROUTING] * 3 + [
    "111000025",
    "012345678",
    "012345672 ",
    "01234567",
    "٠١٢٣٤٥٦٧٢",
    "",
    None,
]
ACCOUNTS = ["12345", "12345", "A-1", "123456789012345678", "12 34", "Nº🧾", "", None]
MALFORMED_BODIES = [
    None,
    "",
    " ",
    "<html>",
    "[]",
    "7",
    '{"status": 429}',
    '{"items": 3, "settled_claims": {}}',
]
CLAIMS = [f"C{number}" for number in range(240)] + ["c1", "C1 ", "", "Cé", "C￮", "C🧾"]
BILLING_PROVIDERS = (
    PROVIDERS + [f"20000000{number:02}" for number in range(12)] + [None]
)


def generate_edge_case_tables(seed):
    """Generate rows for every input table, keyed by table name."""
    generator = _RandomRowGenerator(seed)
    return {
        "adjudications": generator.with_copies(generator.versions()),
        "provider_accounts": generator.with_copies(generator.accounts()),
        "payments": generator.payments,
        "payment_records": generator.with_copies(
            [generator.record() for _ in range(280)]
        ),
        "gl_claim_status": generator.with_copies(
            [generator.mark() for _ in range(170)]
        ),
        "response_files": generator.with_copies(
            [generator.response_file(file_id) for file_id in range(90)]
        ),
        "gl_pages": generator.with_copies(
            [generator.page(page_id) for page_id in range(60)]
        ),
        "batch_runs": [
            generator.run(*days) for days in pairwise(sorted({*DAYS[1:], "2024-04-01"}))
        ],
    }


class _RandomRowGenerator:
    """Generates random rows, most of which reference a shared set of payments."""

    def __init__(self, seed):
        self.random = Random(seed)
        choices = (
            AMOUNTS,
            DAYS,
            PROVIDERS,
            STATUSES,
            MEMBERS,
            [*DAYS, *LATER_DAYS, None],
            CODES,
        )
        self.payments = [
            rows.payment(claim, *map(self.any, choices))
            for claim in self.random.sample(CLAIMS, 160)
        ]

    def any(self, options):
        return self.random.choice(options)

    def mostly(self, default, *alternatives):
        return default if self.random.random() < 0.75 else self.any(alternatives)

    def moment(self, *days):
        return f"{self.any(days)} {self.any(TIMES)}"

    def paid(self):
        claim, _, provider, amount, _, day, *_ = self.any(self.payments)
        return claim, provider, amount, day

    def with_copies(self, table):
        table = table + self.random.sample(table, len(table) // 8)
        return self.random.sample(table, len(table))

    def version(self, claim, provider, amount, day):
        adjudicated_at = self.any([self.moment(day)] * 12 + [None])
        details = map(self.any, (DECISIONS, MEMBERS, ["IN", "OON", "oon", None]))
        return rows.version(
            claim, self.mostly(amount, "2.665"), adjudicated_at, provider, *details
        )

    def versions(self):
        general_choices = (CLAIMS, BILLING_PROVIDERS, UNROUNDED, DAYS + LATER_DAYS)
        reprocessed_choices = (
            self.random.sample(CLAIMS, 6),
            PROVIDERS,
            UNROUNDED,
            DAYS[-7:],
        )
        random_versions = [
            self.version(*map(self.any, choices))
            for choices in [general_choices] * 350 + [reprocessed_choices] * 150
        ]
        return random_versions + [self.version(*self.paid()) for _ in range(150)]

    def accounts(self):
        choices = (BILLING_PROVIDERS[4:], ACCOUNTS, ROUTINGS)
        return [
            rows.account(PROVIDERS[0], "777"),
            *(rows.account(*map(self.any, choices)) for _ in range(30)),
        ]

    def record(self):
        claim, _, _, day = self.paid()
        state = map(self.any, ([*STATUSES, None], [day, None], CODES))
        record = rows.record(
            self.mostly(claim, *CLAIMS),
            self.mostly(day, *DAYS),
            self.moment(day, DAYS[-4]),
            *state,
        )
        return self.mostly(record, (*record[:2], None, *record[3:]))

    def mark(self):
        claim, _, _, day = self.paid()
        details = map(
            self.any,
            (["MATCHED", "UNMATCHED", None], [day, DAYS[-1], None], ["-3", None]),
        )
        return rows.mark(claim, self.mostly(day, DAYS[1], None), *details)

    def response_file(self, file_id):
        day = self.any([*DAYS, DAYS[-1], DAYS[-1]])
        batch_claims = [
            payment[0] for payment in self.payments if payment[5] == day
        ] or CLAIMS
        settlement_dates = [*DAYS, "2024-02-30", "2024-3-1", "", None]
        build_file, details = self.any(
            [(rows.confirmation_file, settlement_dates), (rows.rejection_file, CODES)]
        )
        claims = [
            self.mostly(self.any(batch_claims), self.any(CLAIMS), None)
            for _ in range(self.any([0, 3, 9]))
        ]
        elements = [(claim, self.any(details)) for claim in claims]
        _, key, received_at, body = build_file(
            file_id, elements, day, self.moment(day, DAYS[-2])
        )
        invalid_keys = [key.replace(day, "2024-02-30"), f"notices/{day}/NOTICE.json"]
        return self.spoiled(
            (file_id, self.any([key] * 20 + invalid_keys), received_at, body)
        )

    def line(self):
        claim, provider, amount, day = self.paid()
        line = rows.line(
            self.mostly(
                self.any([claim, None]),
                "ADJ",
                self.any(CLAIMS),
                f'{claim} re: "é"\n',
                f" {claim}",
            ),
            self.mostly(
                amount,
                float(amount),
                self.any(AMOUNTS),
                "0.000001",
                "100.005",
                "n/a",
                None,
            ),
            self.mostly(day, self.any(DAYS), self.any(DAYS), "2024-13-01", None),
            self.mostly(provider, self.any(PROVIDERS), None),
            self.mostly(None, amount),
        )
        description = line["description"]
        invalid_descriptions = [
            description.lower(),
            f" {description}",
            "CLAIM PAYMENTS C1",
            None,
        ]
        return {
            **line,
            "description": self.any([description] * 15 + invalid_descriptions),
        }

    def page(self, page_id):
        fetch_id, is_second_page = divmod(page_id, 2)
        page_number, has_more = self.mostly(
            (is_second_page + 1, not is_second_page), (1, False), (4, True), (0, True)
        )
        lines = [self.line() for _ in range(self.any([0, 6, 12]))]
        return self.spoiled(
            rows.page(
                page_id,
                lines,
                self.any(DAYS),
                fetch_id,
                page_number,
                has_more,
                self.moment(*DAYS),
            )
        )

    def spoiled(self, document_row):
        *metadata, body = document_row
        variants = [
            body[:-1],
            body[: len(body) // 2],
            f"{body} x",
            json.dumps(json.loads(body), indent=1),
        ]
        return (
            *metadata,
            (
                self.any(MALFORMED_BODIES + variants)
                if self.random.random() < 0.15
                else body
            ),
        )

    def run(self, day, next_day):
        return rows.run(
            day,
            self.mostly(self.moment(day), None),
            self.mostly(self.moment(day, next_day), None),
        )
