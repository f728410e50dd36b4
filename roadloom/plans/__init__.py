"""End-to-end batch jobs that read their input, run the operators and publish the result."""
