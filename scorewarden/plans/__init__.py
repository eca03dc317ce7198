"""Pipeline stages and their orchestration. Stages run operators on DataFrames and write audit artifacts to a folder."""
