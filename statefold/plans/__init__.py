"""Tables and jobs: catalog tables for the orders and staging data, and the batch jobs that
read the input tables, run the operators and write results back."""
