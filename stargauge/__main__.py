from stargauge.cli import main

main()
