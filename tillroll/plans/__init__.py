"""Report pipelines: restartable jobs that build all of a business's reports from one entry point."""
