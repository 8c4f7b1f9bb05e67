from stopflow.cli import main

main()
