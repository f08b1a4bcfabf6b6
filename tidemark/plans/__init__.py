"""Multi-operator batch jobs and the job catalogue."""
