"""The pipeline wired together: the table model, rebuild and publishing, and runnable jobs."""
