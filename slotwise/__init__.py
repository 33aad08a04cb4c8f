"""slotwise: Spark jobs for a home-visit booking service.

The service keeps six tables (pending appointments, completed visits, the
taken-slot ledger, customers, the callback queue and the contact inbox) and
receives request logs (booking requests, booking-flow steps, code checks,
staff commands, public form posts and raw POST bodies).  Every job here is a
DataFrame plan over those tables: bulk validation, availability, bookings,
approvals and cancellations, callback registration, patient histories,
reminders, notifications, audits and streaming intake.
"""

__all__ = ["session"]
