"""The jobs: each module holds a job's transforms (DataFrames in, DataFrame out)
and ``run_*`` functions that read the inputs from a folder, run the transforms,
check the result, write the warehouse tables and return the published table.
"""
