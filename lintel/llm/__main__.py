from lintel.cli import discover_jobs, main
from lintel.llm import jobs

main(jobs=discover_jobs(jobs))
