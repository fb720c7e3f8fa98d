"""Continuous maintenance of the clean lines and reports as export rows land."""
