from stargauge.cli import main
from stargauge.llm import jobs

main(modules=[jobs])
