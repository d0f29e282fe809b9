"""Report documents, their sinks, the month-end pack and ready-to-run jobs."""
