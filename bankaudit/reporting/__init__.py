"""Reporting on audit findings: fraud alerts and risk summaries for investigators and managers."""
