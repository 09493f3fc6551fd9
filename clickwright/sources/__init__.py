"""Readers of the ad logs and writers of the job's text outputs."""
