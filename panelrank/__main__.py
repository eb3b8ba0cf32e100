from panelrank.cli import main

main()
