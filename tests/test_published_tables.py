"""Jobs that go on from the tables an earlier run published."""

import pytest

from slotwise.operators import changes, people
from slotwise.sources.tables import read_requests, scan_table
from tests.conftest import duck_for, rows_of


def _replay_one_by_one(spark, folder):
    """Outcomes of applying requests and commands one at a time."""
    rejected = {r["request_id"] for r in changes.book_appointments_job(spark, folder).collect()
                if r["outcome"] == "rejected"}
    log = [(r["ts"], 1, r["request_id"], r) for r in read_requests(spark, folder, "booking_requests").collect()]
    log += [(r["ts"], 0, r["request_id"], r) for r in read_requests(spark, folder, "admin_actions").collect()
            if r["action"] in ("approve", "cancel")]
    pending = {r["id"]: (str(r["date"]), r["slot"]) for r in scan_table(spark, folder, "appointments").collect()}
    taken = {(str(r["date"]), r["slot"]) for r in scan_table(spark, folder, "slots").collect()}
    out = []
    for _, request, number, row in sorted(log, key=lambda step: step[:3]):
        if not request:
            pair = pending.pop(row["appointment_id"], None)
            if pair and row["action"] == "cancel":
                taken.discard(pair)
            done = "approved" if row["action"] == "approve" else "cancelled"
            out.append(("staff", number, done if pair else "Appointment not found"))
        elif number in rejected:
            out.append(("booking", number, "rejected"))
        else:
            pair = (row["date"], row["slot"])
            out.append(("booking", number, "Slot not available" if pair in taken else "booked"))
            taken.add(pair)
    return sorted(out), taken


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_enquiry_conversion(spark, request, data):
    tables = request.getfixturevalue(data)
    got = rows_of(people.enquiry_conversion_monthly_job(spark, tables))
    want = duck_for(tables).execute(people.ENQUIRY_CONVERSION_MONTHLY_SQL).fetchall()
    want = sorted((("d", str(r[0])), *r[1:4], r[4]) for r in want)
    assert [r[:4] for r in got] == [r[:4] for r in want]
    assert [r[4] for r in got] == pytest.approx([r[4] for r in want])
