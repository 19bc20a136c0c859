"""Tables for analysts: histories, cohorts and reconciliations."""
