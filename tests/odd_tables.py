"""Small synthetic tables covering the edge cases that their schemas allow.

Keys are skewed: a third of the rows share one envelope, sender or address. The data includes
tied timestamps, nulls in nullable columns, and deliberately truncated JSON.
"""

import json
import random
from datetime import datetime, timedelta

from inktrail import schemas
from tests.builders import page, response, write_parquet_file

STATUSES = [
    "created",
    "sent",
    "delivered",
    "completed",
    "completed",
    "voided",
    "declined",
    "Sent ",
]
TEXTS = ["", " ", "Wrong file", " wrong\tFILE\n", "Décliné 🖊", 'a,"b"']
NUM_STORED_ENVELOPES = 90


class RandomValueGenerator(random.Random):
    """Generate random column values, documents and rows for the test tables."""

    def or_null(self, value):
        return None if self.random() < 0.12 else value

    def skewed(self, size):
        return 0 if self.random() < 1 / 3 else self.randrange(size)

    def envelope_id(self):
        return f"e{self.skewed(NUM_STORED_ENVELOPES + 20)}"

    def status(self):
        return self.or_null(self.choice(STATUSES))

    def text(self):
        return self.or_null(self.choice(TEXTS))

    def email(self):
        user_id = self.skewed(25)
        address = f"p{user_id}@{'ab'[user_id % 2]}.example"
        return self.or_null(
            self.choice([*[address] * 6, f" {address.upper()}", "", f"p{user_id}@"])
        )

    def time(self, start=datetime(2025, 1, 31, 16, 30)):
        days = self.choice([-400, 0, 0, 1, 3, 28, 35])
        minutes = self.choice([0, 0, 30, 61, 450])
        return start + timedelta(days=days, minutes=minutes)

    def times(self, *events):
        common_events = events[:-1]
        rare_ts = self.time() if self.random() < 0.15 else None
        return {f"{e}_at": self.or_null(self.time()) for e in common_events} | {
            f"{events[-1]}_at": rare_ts
        }

    def recent_time(self):
        return self.time(datetime(2025, 4, 28))

    def hours(self):
        return self.or_null(self.randrange(-50, 900) / 20)

    def json(self, value):
        text = json.dumps(value, indent=self.choice([None, 1]))
        return self.choices([text, text[:-3], None], [30, 1, 1])[0]

    def written_time(self):
        iso_ts = self.recent_time().isoformat()
        variants = [f"{iso_ts}Z", f"{iso_ts}-03:00", iso_ts[:10], "soon", None, 7]
        return self.choices(variants, [50, 4, 4, 4, 4, 1])[0]

    def recipients_document(self):
        def make_recipient():
            return {
                "recipientId": self.or_null(str(self.randrange(4))),
                "email": self.email(),
                "status": self.status(),
                "routingOrder": self.choices(["1", 2, None], [20, 20, 1])[0],
                "sentDateTime": self.written_time(),
                "signedDateTime": self.written_time(),
            }

        recipient_types = self.sample(
            ["signers", "agents", "editors"], self.randrange(4)
        )
        return {
            key: [make_recipient() for _ in range(self.randrange(3))]
            for key in recipient_types
        }

    def document(self, envelope_id):
        fields = [("department", self.text()), ("replaces", self.envelope_id())] * 2
        custom_fields = [
            {"name": name, "value": value} for name, value in self.sample(fields, 2)
        ]
        return {
            "envelopeId": envelope_id,
            "status": self.status(),
            "emailSubject": self.text(),
            "sender": self.choices([{"email": self.email()}, None], [20, 1])[0],
            "templateId": self.text(),
            "expireAfter": self.choice(["30", 14, 0, "never", None, 10**12]),
            "customFields": {"textCustomFields": custom_fields},
            "recipients": self.recipients_document(),
            **{
                f"{e}DateTime": self.written_time()
                for e in ("created", "sent", "completed")
            },
        }

    def envelope(self, index):
        row = {
            "id": 2 * index + 1,
            "envelope_id": f"e{index}",
            "status": self.status(),
            "subject": self.choice([None, "Contract\n"]),
            "sender_name": self.text(),
            "sender_email": self.email(),
            "void_reason": self.text(),
            "hours_to_sign": self.hours(),
            "raw_json": self.json(self.document(f"e{index}")),
            **self.times("created", "sent", "delivered", "completed", "voided"),
        }
        return row if index else row | {"status": "completed", "raw_json": "{}"}

    def recipient(self, index):
        return {
            "id": 3 * index + 1,
            "envelope_id": self.envelope_id(),
            "recipient_id": str(index) if index % 20 else None,
            "name": self.or_null(self.choice(["", f"Name {self.randrange(150)}"])),
            "email": self.email(),
            "role_name": self.text(),
            "status": self.status(),
            "routing_order": self.or_null(self.skewed(30)),
            "decline_reason": self.text(),
            "hours_to_sign": self.hours(),
            **self.times("sent", "delivered", "signed", "declined"),
        }

    def delivery(self, seq):
        payload = self.json(self.document(self.envelope_id()))
        fetched_at = datetime(2025, 5, 29) + timedelta(hours=5 * (seq // 20))
        return seq, self.or_null(self.recent_time()), fetched_at, payload

    def response(self, page_no):
        body = self.json(
            page(250, *(self.document(self.envelope_id()) for _ in range(3)))
        )
        return response(
            page_no, self.skewed(7), 100 * self.randrange(4), body, self.or_null(200)
        )

    def answer(self, index):
        returned_id = self.choices(
            [f"e{index}", f"E{index}", self.envelope_id()], [8, 1, 1]
        )[0]
        return f"e{index}", self.json(self.document(returned_id))

    def request(self, _):
        return self.or_null(self.envelope_id()), self.or_null(self.recent_time())


def write_edge_case_tables(output_dir, seed=0):
    """Write all eight tables to `output_dir` as Parquet, with rows in random order."""
    rng = RandomValueGenerator(seed)
    table_specs = [
        (schemas.ENVELOPES, rng.envelope, range(NUM_STORED_ENVELOPES)),
        (schemas.RECIPIENTS, rng.recipient, range(300)),
        (schemas.ENVELOPE_FEED, rng.delivery, range(0, 600, 2)),
        (schemas.LISTING_PAGES, rng.response, range(60)),
        (schemas.LOOKUP_REQUESTS, rng.request, range(90)),
        (
            schemas.RECIPIENT_DOCS,
            lambda index: (f"e{index}", rng.json(rng.recipients_document())),
            range(0, 100, 2),
        ),
        (
            schemas.SYNC_STATE,
            lambda index: (index, "last_sync_at", "2025-04-28T00:30:00.5"),
            [2],
        ),
        (
            schemas.ENVELOPE_DOCS,
            rng.answer,
            [index for index in range(110) if index % 9 != 8],
        ),
    ]
    for table, make_row, indices in table_specs:
        rows = [make_row(index) for index in rng.sample(indices, len(indices))]
        write_parquet_file(output_dir / f"{table.name}.parquet", table, rows)
