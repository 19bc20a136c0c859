"""Business definitions shared across jobs: non-test customer, active user, payment, lead, etc."""
